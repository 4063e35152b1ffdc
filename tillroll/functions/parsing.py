"""Strict parsing of strings into typed values.

Spark's casts accept many formats that the feeds do not allow (padding, exponents, ``yes``, ``2024-1-5``), so
strings are validated against the type's pattern before casting. Results do not depend on the session's time
zone or ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = _INTEGER + r"(\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = _HOUR_MINUTE + r":[0-5][0-9](\.[0-9]{1,6})?"

# Regex patterns for the formats that the feeds allow for each data type.
_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "decimal": _NUMBER,
    "double": _NUMBER,
    "boolean": r"(?i)(true|false)",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE}([T ]{_TIME}(Z|[+-]{_HOUR_MINUTE})?)?",
}

# Casting to timestamp_ntz ignores the UTC offset, so subtract it explicitly.
_UTC_TIMESTAMP_SQL = """
    if(substr({text}, -3, 1) = ':' AND substr({text}, -6, 1) IN ('+', '-'),
       try_cast(left({text}, length({text}) - 6) AS timestamp_ntz)
           - try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE),
       try_cast({text} AS timestamp_ntz))"""


def get_base_type(data_type: str) -> str:
    """A type's name without its parameters: ``decimal`` for ``decimal(10,2)``."""
    return data_type.partition("(")[0]


def is_numeric(data_type: str) -> bool:
    return get_base_type(data_type) in ("bigint", "int", "decimal", "double")


def matches_type_format(column: str, data_type: str) -> Column:
    """Check whether ``column`` matches the format of ``data_type``. The value may still be out of range."""
    return F.expr(rf"{column} RLIKE r'\A{_TYPE_PATTERNS[get_base_type(data_type)]}\z'")


def parse(column: str, data_type: str) -> Column:
    """Parse a string ``column`` as ``data_type``, returning null for malformed or out-of-range values.

    Decimals are rounded half away from zero. Timestamps with an offset are converted to UTC.
    """
    if data_type == "string":
        return F.col(column)
    cast_sql = (
        _UTC_TIMESTAMP_SQL.format(text=column)
        if data_type == "timestamp_ntz"
        else f"try_cast({column} AS {data_type})"
    )
    return F.when(matches_type_format(column, data_type), F.expr(cast_sql))
