"""Pack wide rows into a few arrays to reduce shuffle cost.

Spark allocates eight bytes per row field and copies rows field by field at each step. In an
array, a SMALLINT takes two bytes and the array is copied as a single block.
"""

from collections import defaultdict
from collections.abc import Iterable

from paykiln.functions.sql_text import array_sql, quoted


class ColumnPacker:
    """Build SQL expressions that pack columns into one array per data type and unpack them."""

    def __init__(self, dtypes: Iterable[tuple[str, str]], prefix: str) -> None:
        columns_by_type = defaultdict(list)
        for name, dtype in dtypes:
            columns_by_type[dtype].append(name)
        self.arrays = {
            f"{prefix}_{index}": names
            for index, names in enumerate(columns_by_type.values())
        }

    def packed(self) -> list[str]:
        """Return the select expressions that build the packed arrays."""
        return [
            f"{array_sql(map(quoted, self.arrays[array_col]))} AS {array_col}"
            for array_col in self.arrays
        ]

    def unpacked(self, columns: Iterable[str]) -> list[str]:
        """Return expressions selecting ``columns`` by their original names, unpacking as needed."""
        unpack_exprs = {
            name: f"get({array_col}, {index}) AS {quoted(name)}"
            for array_col, names in self.arrays.items()
            for index, name in enumerate(names)
        }
        return [unpack_exprs.get(name, quoted(name)) for name in columns]
