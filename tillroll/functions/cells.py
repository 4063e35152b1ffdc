"""Column expressions for splitting pipe-delimited lines into cells."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid recursion in the regex engine, regardless of cell length.
_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"'


def split_cells(line_col: str) -> Column:
    """Split ``line_col`` into an array of strings, preserving empty cells and whitespace.

    Double-quoted cells may contain pipes and escaped (doubled) quotes, and are returned unquoted. Any other
    quote is a literal character. Lines without quotes, by far the most common case, use a simple split.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(line_col, F.lit("|")), F.lit(rf"({_QUOTED_CELL}|[^|]*)\|")
    )
    return F.when(
        F.contains(line_col, F.lit('"')), F.transform(raw_cells, _unquote)
    ).otherwise(F.split(line_col, r"\|"))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unquoted).otherwise(cell)


def cell_at(cells_col: str, index: Column | int) -> Column:
    """Return the cell at the zero-based ``index``, or null if it is missing or empty."""
    return F.nullif(F.get(cells_col, index), F.lit(""))


def header_name(cell: Column | str) -> Column:
    """Normalize a header cell for matching declared column names: trim spaces and lowercase ASCII letters."""
    return F.translate(F.trim(cell), ascii_uppercase, ascii_lowercase)
