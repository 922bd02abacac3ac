"""Read the input tables, each a Parquet file or directory named ``<table>.parquet``.

Jobs, queries and streams all read raw bars and raw quotes through ``RawFiles``.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotewright.sources.paths import is_directory, path_exists
from quotewright.sources.raw_files import (
    BAR_FORMAT,
    QUOTE_FORMAT,
    RAW_FORMATS,
    RawFiles,
)
from quotewright.sources.schemas import INPUT_TABLES, RAW_OPTIONS, to_ddl, empty_frame
from quotewright.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

MAX_BATCH_FILES = 10_000


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _write_file_audit(files: RawFiles, audit: PartitionedTable | None) -> RawFiles:
    """Upsert file validation results into the ``audit`` table.

    The table is only created once a file is unreadable. After that it is always updated, so it also records repairs.
    """
    if audit is not None and (files.n_unreadable or audit.exists()):
        audit.upsert(files.verdicts, ["file"])
    return files


def scan_bars(
    spark: SparkSession, path: str, audit: PartitionedTable | None = None
) -> DataFrame:
    """Read raw bars from all readable files. ``has_adj_close`` flags bars whose file has an adjusted close column.

    Raises if the input is missing. If any file is unreadable, validation results for all files go to ``audit``.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no raw bars at {path}")
    return _write_file_audit(RawFiles(spark, BAR_FORMAT, [path]), audit).traced.drop(
        "file"
    )


def scan_option_snapshots(
    spark: SparkSession, path: str, audit: PartitionedTable | None = None
) -> DataFrame:
    """Read raw quotes from all readable files, or return an empty DataFrame if the input is missing.

    If any file is unreadable, validation results for all files go to ``audit``.
    """
    if not path_exists(spark, path):
        log.warning("no raw quotes at %s", path)
        return empty_frame(spark, RAW_OPTIONS)
    return _write_file_audit(RawFiles(spark, QUOTE_FORMAT, [path]), audit).rows


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns are null; a missing table raises an error."""
    if table in RAW_FORMATS:
        return RawFiles(spark, RAW_FORMATS[table], [table_path(data_dir, table)]).rows
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        table_path(data_dir, table)
    )


@dataclass(frozen=True)
class TableStream:
    """A streaming DataFrame and a function that maps each micro-batch to table rows (identity by default)."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    audit: PartitionedTable | None = None,
) -> TableStream:
    """Stream a table's files as they arrive.

    For raw tables, the stream contains only file paths, and each micro-batch validates and reads its own files.
    """
    # The file source requires a directory or a glob. Using a glob also supports tables stored as a single file.
    path = table_path(data_dir, table)
    pattern = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.option("maxFilesPerTrigger", MAX_BATCH_FILES)
    if table not in RAW_FORMATS:
        return TableStream(reader.schema(to_ddl(INPUT_TABLES[table])).parquet(pattern))

    def read_batch(batch_df: DataFrame) -> DataFrame:
        escaped_paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        if not escaped_paths:
            return empty_frame(spark, INPUT_TABLES[table])
        files = RawFiles(
            spark,
            RAW_FORMATS[table],
            escaped_paths,
            root=path if is_directory(spark, path) else None,
        )
        return _write_file_audit(files, audit).rows

    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return TableStream(
        reader.load(pattern, "binaryFile", schema, recursiveFileLookup=True).selectExpr(
            "path"
        ),
        read_batch,
    )
