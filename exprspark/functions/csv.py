"""CSV cells with double-quote quoting, read and written as Spark expressions.

Chunk lines can hold hundreds of thousands of cells, so a line is split with one
regular expression instead of a schema as wide as the widest header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell: a quoted run (inner quotes doubled) or a run without commas, preceded
# by the line start or a comma.  The look-behind keeps empty cells as matches; the possessive repeats need no stack,
# so a cell may have any length.
CELL_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_csv_line(c: str | Column) -> Column:
    """Array of the line's cells, unquoted, spaces kept; an empty line gives one empty cell."""
    line = _col(c)
    raw = F.when(line == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(line, F.lit(CELL_PATTERN), 1))
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def csv_cell(c: str | Column) -> Column:
    """A cell as written: NULL becomes empty; commas, quotes, CR or LF force quoting."""
    x = _col(c)
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.isNull(), F.lit("")).when(x.rlike('[,"\r\n]'), quoted).otherwise(x)


def csv_line(cells: Column) -> Column:
    """Join an array of already-quoted cells with commas."""
    return F.array_join(cells, ",")
