"""Materialize intermediate tables in the cluster's shared directory.

A materialized table survives executor failures. It also lets adaptive query execution split a skewed key in the next
join, which it cannot do when one side of that join comes directly from an aggregation.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotewright.runtime import new_scratch_dir, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Shuffle files are removed without waiting for garbage collection."""
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Most columns here are hashes, which do not benefit from dictionary encoding.
        frame.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in a scratch directory that is retained for later reads."""
    return _write(frame, new_scratch_dir(frame.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with temporary_folder(spark) as temp_dir:
        yield lambda frame: _write(frame, f"{temp_dir}/{next(table_ids)}")
