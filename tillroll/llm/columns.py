"""Pass a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame


class PassthroughColumns:
    """Exposes ``df`` as ``rows``, with every column except ``used_columns`` renamed to a temporary alias."""

    def __init__(self, df: DataFrame, *used_columns: str):
        self._names = {
            name if name in used_columns else f"carried_{i}": name
            for i, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, result_df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the original column names and append ``added_columns``, which replace any of the same name."""
        original_names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in added_columns
        }
        return result_df.select(*original_names, *added_columns).toDF(
            *original_names.values(), *added_columns
        )
