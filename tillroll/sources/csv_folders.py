"""Read and write folders of gzipped CSV files in the format that warehouse loaders expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import gzip_files
from tillroll.sources.folders import escape_glob

# Every file has a header, embedded quotes are doubled, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Append ``df`` to ``path``. Timestamps use a space separator and include fractional seconds only if needed."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("timestamp")
    ]
    (
        df.withColumns({name: F.col(name).cast("string") for name in timestamp_columns})
        .write.mode("append")
        .options(
            **_DIALECT,
            **gzip_files.WRITE_OPTIONS,
            maxRecordsPerFile=gzip_files.MAX_LINES_PER_FILE,
        )
        .partitionBy(*partition_columns)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all files in ``path``, skipping headers. Fields may span lines; empty strings are read as null."""
    # By default, the parser treats NUL as an escape character and drops it from quoted fields.
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, charToEscapeQuoteEscaping='"'
    )
    return reader.csv(escape_glob(path))
