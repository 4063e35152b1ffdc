"""Dimension lookups that add hierarchy attributes to fact rows.

The hierarchies contain duplicate keys, sometimes with conflicting values, so a plain join would fan out
sales rows. A lookup resolves each attribute independently to its minimum non-null value per key, and
returns null for a null or unmatched key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import (
    CALENDAR,
    COSTS,
    PRICE_STATES,
    PRODUCTS,
    SITES,
    STORES,
    TRANSACTIONS,
    Feed,
)
from tillroll.functions.parsing import parse
from tillroll.functions.predicates import all_not_null
from tillroll.operators.joins import join_lookup
from tillroll.sources.tables import read_table

# The fact table's foreign key for each hierarchy. Products come first: only they can be too large to
# broadcast, so they are joined before other lookups widen the rows.
FOREIGN_KEYS = {
    PRODUCTS: "sku_id",
    CALENDAR: "fscldt_id",
    SITES: "pos_site_id",
    STORES: "pos_site_id",
    PRICE_STATES: "price_substate_id",
}


class StarSchema:
    """The fact tables and their hierarchies. ``read`` loads a feed as a DataFrame."""

    def __init__(self, read: Callable[[Feed], DataFrame]):
        self.read = cache(read)

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Create a star schema backed by the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    @property
    def costs(self) -> DataFrame:
        return self.read(COSTS)

    def keyed_rows(self, hierarchy: Feed, *attributes: str) -> DataFrame:
        """Return hierarchy rows with a non-null key, renaming the key to match the fact table's foreign key."""
        (key,), foreign_key = hierarchy.key, FOREIGN_KEYS[hierarchy]
        # Price states have string keys such as "04" and "P", while the foreign key in transactions is numeric.
        join_key = parse(key, "bigint") if hierarchy == PRICE_STATES else key
        hierarchy_df = (
            self.read(hierarchy)
            .select(join_key, *attributes)
            .toDF(foreign_key, *attributes)
        )
        return hierarchy_df.filter(all_not_null([foreign_key]))

    def members(self, hierarchy: Feed, *attributes: str) -> DataFrame:
        """Deduplicate the hierarchy to one row per key, taking the minimum of each of the ``attributes``."""
        min_exprs = [F.min(attribute).alias(attribute) for attribute in attributes]
        return (
            self.keyed_rows(hierarchy, *attributes)
            .groupBy(FOREIGN_KEYS[hierarchy])
            .agg(*min_exprs)
        )

    def look_up(
        self, facts: DataFrame, *attributes: str, skewed: bool = True
    ) -> DataFrame:
        """Join ``attributes`` from the hierarchies that declare them, without dropping or duplicating fact rows."""
        unknown_attributes = set(attributes).difference(
            *(hierarchy.columns for hierarchy in FOREIGN_KEYS)
        )
        if unknown_attributes:
            raise ValueError(f"No hierarchy declares {sorted(unknown_attributes)}.")
        for hierarchy, foreign_key in FOREIGN_KEYS.items():
            lookup_columns = [
                attribute for attribute in attributes if attribute in hierarchy.columns
            ]
            if lookup_columns:
                facts = join_lookup(
                    facts,
                    self.members(hierarchy, *lookup_columns),
                    [foreign_key],
                    skewed=skewed,
                )
        return facts
