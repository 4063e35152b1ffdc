"""Helpers for running NumPy code in Spark's Python workers, with batches limited by bytes rather than row count."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import byte_offsets, iter_batch_slices

# The operators' intermediate arrays use 20 to 40 times as much memory as the input text batch.
BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this checkout to the workers' ``PYTHONPATH`` and limit the Arrow batch size unless already configured."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    # Disable tokenizer parallelism because Spark gives each task one core.
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a batch that is well over ``BATCH_BYTES``. Spark only checks the limit after adding a row."""
    return list(iter_batch_slices(byte_offsets(texts), BATCH_BYTES * 5 // 4))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF after :func:`sanitise_text`. Only the text column is sent to the workers."""
    prepare_workers(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into downstream filters and evaluate it twice.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        sanitise_text(text)
    )
