"""Feed cleaning: cast strings to their declared types, drop rows with null keys, and fill missing values.

Every step is a projection or a filter, so cleaning needs no shuffle and also works on streams. Columns
that the feed does not declare pass through, and declared columns that are absent are skipped.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame

from tillroll.feeds import Feed
from tillroll.functions.parsing import get_base_type, parse
from tillroll.functions.predicates import all_not_null

# Default fill value for each base type. Dates and timestamps have no default.
DEFAULTS = {"bigint": 0, "int": 0, "decimal": 0, "string": "UNKNOWN", "boolean": False}


class FillPolicy(Enum):
    """Controls which missing values are filled.

    ``TYPED`` fills every type that has a default, so sales with a missing id are kept under id 0.
    ``STRINGS_ONLY`` leaves ids and amounts null, so such sales are excluded from the weekly table.
    """

    TYPED = "typed"
    STRINGS_ONLY = "strings_only"


def clean(
    df: DataFrame, feed: Feed, policy: FillPolicy = FillPolicy.TYPED
) -> DataFrame:
    """Cast types, drop null keys and fill missing values. Filling comes last so that a null key never becomes 0."""
    return fill_missing(
        drop_null_keys(cast_to_declared_types(df, feed), feed), feed, policy
    )


def cast_to_declared_types(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse string columns into their declared types. Invalid values become null."""
    string_columns = {name for name, data_type in df.dtypes if data_type == "string"}
    fields_to_cast = [
        field
        for field in feed.fields
        if field.name in string_columns and field.type != "string"
    ]
    return df.withColumns(
        {field.name: parse(field.name, field.type) for field in fields_to_cast}
    )


def drop_null_keys(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(all_not_null(feed.key))


def fill_missing(
    df: DataFrame, feed: Feed, policy: FillPolicy = FillPolicy.TYPED
) -> DataFrame:
    return df.fillna(
        {
            name: value
            for name, value in get_fill_values(feed, policy).items()
            if name in df.columns
        }
    )


def get_fill_values(feed: Feed, policy: FillPolicy) -> dict[str, int | str | bool]:
    """Return the default value for each column that ``policy`` fills. Required columns are never filled."""
    fillable_types = DEFAULTS if policy is FillPolicy.TYPED else ("string",)
    return {
        field.name: DEFAULTS[get_base_type(field.type)]
        for field in feed.fields
        if get_base_type(field.type) in fillable_types
        and field.name not in feed.required_columns
    }
