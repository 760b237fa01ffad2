import sys

from paykiln.cli import main

sys.exit(main())
