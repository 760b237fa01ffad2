"""Lightweight file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def locate(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the directory's fully qualified URI, as required by non-Spark readers."""
        return (
            self._files.makeQualified(self._path(""))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._path(name))

    def subfolders(self, name: str) -> list[str]:
        """List the names of the immediate subdirectories of ``name``."""
        statuses = self._files.listStatus(self._path(name))
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def modified_millis(self, name: str) -> int:
        """Return a file's modification time in milliseconds since the Unix epoch."""
        return self._files.getFileStatus(self._path(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and then renaming a temporary file."""
        if self.exists(name):
            raise FileExistsError(self.locate(name))
        target_path = self._path(name)
        temp_name = f".partial-{uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(temp_name), target_path):
            raise OSError(f"could not create {self.locate(name)}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subdirectory, without creating it."""
        return OwnFolder(self, f"{prefix}{uuid4().hex}")

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.locate(name))


class OwnFolder:
    """A directory owned by this run. These are the only directories the library can delete."""

    def __init__(self, parent: Folder, name: str) -> None:
        self._parent = parent
        self.name = name
        self.path = parent.locate(name)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._parent._files.delete(self._parent._path(self.name), True)
