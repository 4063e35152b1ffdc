"""Literals for nested data types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed literal from a list or dict, avoiding the JVM call that ``lit`` would make per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
