"""Helpers for keying documents and adding annotation columns while preserving their other columns."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from quotewright.functions.joins import null_safe_join
from quotewright.llm.words import SLICE_BYTES, slices_by_bytes
from quotewright.runtime import broadcast_if_small

# ``variant`` is a hash of the text. It distinguishes rows with duplicate or null ids.
DOC_KEY = ["doc_id", "variant"]
# The characters that separate words.
WHITESPACE_CHARS = " \t\n\v\f\r"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

Kernel = Callable[[Iterator[pa.Array]], Iterator[list]]


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("variant"),
    ]


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key, the text and ``extra_cols``, replacing null texts with empty strings."""
    return docs.select(
        *key_columns(),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def broadcast_if_few(annotations: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized sparse annotations if their row and array element count is small enough.

    Broadcasting avoids shuffling the document text when the annotations are joined.
    """
    size_exprs = (
        f"coalesce(array_size({name}), 0)"
        for name, dtype in annotations.dtypes
        if dtype.startswith("array")
    )
    return broadcast_if_small(
        annotations,
        annotations.selectExpr(f"sum({' + '.join(['1', *size_exprs])})").first()[0]
        or 0,
    )


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    also_by: Sequence[str] = (),
    **output_exprs: str,
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add a column for each of ``output_exprs``.

    The expressions are SQL over ``text`` and the annotation columns. ``annotations`` must have at most one row per
    join key, which is ``DOC_KEY`` plus ``also_by``.
    """
    keyed_docs = select_keyed_text(
        docs.drop(*output_exprs), *also_by, F.struct("*").alias("original")
    )
    joined = null_safe_join(keyed_docs, annotations, [*DOC_KEY, *also_by], "left")
    return joined.selectExpr(
        "original.*", *(f"{expr} AS {name}" for name, expr in output_exprs.items())
    )


def join_sparse_annotations(
    docs: DataFrame, annotations: DataFrame, **output_exprs: str
) -> DataFrame:
    """Apply ``join_annotations`` to materialized annotations for a subset of documents, minimizing the text shuffled.

    If the annotations are too large to broadcast but their keys are not, only the annotated documents are shuffled.
    """
    if (broadcast_annotations := broadcast_if_few(annotations)) is not annotations:
        return join_annotations(docs, broadcast_annotations, **output_exprs)
    hash_col = unique_column_name(docs)
    key_hashes = annotations.select(xxhash64(*DOC_KEY).alias(hash_col))
    if (broadcast_keys := broadcast_if_small(key_hashes)) is key_hashes:
        return join_annotations(docs, annotations, **output_exprs)
    join_condition = xxhash64(*key_columns()) == col(hash_col)
    matched = join_annotations(
        docs.join(broadcast_keys, join_condition, "left_semi"),
        annotations,
        **output_exprs,
    )
    return matched.union(
        join_annotations(
            docs.join(broadcast_keys, join_condition, "left_anti"),
            annotations.limit(0),
            **output_exprs,
        )
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df)
    with_struct = df.withColumn(temp_col, struct)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small byte limit for Arrow batches sent to Python, unless the session already has a limit.

    Executors buffer several off-heap copies of each batch and retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused memory after a task. The Python worker is reused and would hold memory the executor may need."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_column(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    column: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed by an Arrow UDF from a string or binary ``column`` (``text`` by default).

    ``kernel`` receives a task's values in slices of about ``slice_bytes``, with nulls replaced by empty values. For
    each slice, it yields one array per field of ``output_ddl``.
    """
    set_default_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = (
            batch[rows].fill_null("")
            for batch in batches
            for rows in slices_by_bytes(batch, slice_bytes)
        )
        for arrays in kernel(values):
            yield pa.StructArray.from_arrays(arrays, schema.names)
        _release_memory()

    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and evaluates each copy.
    return with_struct_fields(
        df,
        compute.asNondeterministic()(
            col("text").cast("string") if column is None else column
        ),
    )
