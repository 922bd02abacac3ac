"""Read raw bars and quotes from Parquet files that may have schema drift or be corrupt, without losing rows.

Every file is validated on the executors before any row is used. Files that Spark can fully decode with the declared
schema are read directly, with filter pushdown and column pruning. All others are decoded once with Arrow, whatever
their types, cast to the declared types and checkpointed. Files that Arrow cannot read either are skipped entirely and
reported in ``RawFiles.verdicts``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quotewright.functions.expressions import columns, aliased_columns
from quotewright.functions.values import coerce, finite_or_null, mean_ignore_nulls
from quotewright.runtime import checkpoint, register_pickle_by_value
from quotewright.sources.schemas import (
    BAR_KEY,
    QUOTE_ALIASES,
    RAW_BARS,
    RAW_OPTIONS,
    SNAPSHOT_KEY,
    Schema,
    to_ddl,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_FILE_PATH_COLUMN = "_metadata.file_path"
# Sentinel values that never occur in a bar or quote. Spark uses them as defaults when a file lacks the column.
_MISSING_SENTINELS = {"DOUBLE": "-1.0E308D", "BIGINT": "-9223372036854775807L"}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


@dataclass(frozen=True)
class RawFormat:
    """A raw table's schema, its non-nullable ``key`` columns, and the fallbacks for missing columns.

    ``stand_ins`` maps each optional column to a fallback SQL expression, which may reference the schema columns and
    their vendor-specific ``aliases``.
    """

    table: str
    schema: Schema
    key: Sequence[str]
    stand_ins: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored(self) -> Schema:
        """The read schema: the declared columns plus their aliases."""
        return {
            **self.schema,
            **{alias: self.schema[name] for alias, name in self.aliases.items()},
        }


BAR_FORMAT = RawFormat("raw_bars", RAW_BARS, BAR_KEY, {"adj_close": "NULL"})
QUOTE_FORMAT = RawFormat(
    "raw_options",
    RAW_OPTIONS,
    SNAPSHOT_KEY,
    {
        "mid": mean_ignore_nulls(finite_or_null("bid"), finite_or_null("ask")),
        **{name: alias for alias, name in QUOTE_ALIASES.items()},
    },
    QUOTE_ALIASES,
)
RAW_FORMATS = {
    raw_format.table: raw_format for raw_format in (BAR_FORMAT, QUOTE_FORMAT)
}


def _read_columns(
    content: pa.Buffer, path: str, schema: Schema
) -> Iterator[dict[str, pa.Array]]:
    """Yield, per batch, the ``schema`` columns found in a file or its partition path, with ``has_<name>`` flags.

    A column whose type differs from the declared one is losslessly cast to string and returned as ``<name>_text``.
    """
    path_segments = (segment.partition("=") for segment in path.split("/")[:-1])
    partition_values = {
        name.lower(): unquote(value)
        for name, separator, value in path_segments
        if separator
    }
    for batch in pq.ParquetFile(
        pa.BufferReader(content), page_checksum_verification=True
    ).iter_batches():
        available = {
            name.lower(): column
            for name, column in zip(batch.column_names, batch.columns)
        }
        available |= {
            name: pa.repeat(value, len(batch))
            for name, value in partition_values.items()
        }
        arrays = {}
        for name, dtype in schema.items():
            if (column := available.get(name.lower())) is not None:
                arrays |= (
                    {name: column}
                    if column.type == _ARROW_TYPES[dtype]
                    else {f"{name}_text": column.cast("string")}
                )
                arrays[f"has_{name}"] = pa.repeat(True, len(batch))
        yield arrays


def _decode_files(
    files_df: DataFrame, file_paths: Sequence[str], raw_format: RawFormat
) -> DataFrame:
    """Decode ``file_paths`` with Arrow and cast their rows to the declared types.

    Each file produces a status row with its ``n_rows`` or ``error``, followed by its data rows. ``file_no`` is the
    file's index in ``file_paths``.
    """
    read_schema = raw_format.stored
    index_by_path = {path: index for index, path in enumerate(file_paths)}
    status_fields = {"file_no": "BIGINT", "n_rows": "BIGINT", "error": "STRING"}
    text_fields = {f"{name}_text": "STRING" for name in read_schema}
    flag_fields = {f"has_{name}": "BOOLEAN" for name in read_schema}
    output_schema = {**read_schema, **text_fields, **flag_fields, **status_fields}
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in output_schema.items()}
    )

    def build_batch(
        n: int, arrays: dict[str, pa.Array], **constants: object
    ) -> pa.RecordBatch:
        defaults = {
            column.name: pa.repeat(
                pa.scalar(constants.get(column.name), column.type), n
            )
            for column in arrow_schema
        }
        return pa.record_batch(defaults | arrays, arrow_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            read_args, file_index = (
                content.as_buffer(),
                path.as_py(),
                read_schema,
            ), index_by_path[file.as_py()]
            try:
                batch_sizes = [
                    max(map(len, arrays.values()), default=0)
                    for arrays in _read_columns(*read_args)
                ]
            except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
                yield build_batch(
                    1,
                    {},
                    file_no=file_index,
                    n_rows=0,
                    error=" ".join(str(error).split()),
                )
                continue
            yield build_batch(1, {}, file_no=file_index, n_rows=sum(batch_sizes))
            for batch_size, arrays in zip(batch_sizes, _read_columns(*read_args)):
                yield build_batch(batch_size, arrays, file_no=file_index)

    cast_exprs = (
        f"coalesce({coerce(name, dtype.lower(), dtype)}, {coerce(f'{name}_text', 'string', dtype)}) AS {name}"
        for name, dtype in read_schema.items()
    )
    decoded_df = (
        files_df.filter(col(_FILE_PATH_COLUMN).isin(file_paths))
        .selectExpr(_FILE_PATH_COLUMN, "path", "content")
        .mapInArrow(decode, to_ddl(output_schema))
    )
    return decoded_df.selectExpr(
        *cast_exprs, *(f"has_{name}" for name in raw_format.stand_ins), *status_fields
    )


class RawFiles:
    """Validates and reads the files at or under ``paths``. ``root`` is the base path for partition discovery."""

    def __init__(
        self,
        spark: SparkSession,
        raw_format: RawFormat,
        paths: Sequence[str],
        root: str | None = None,
    ):
        self._spark = spark
        self._format = raw_format
        self._paths = list(paths)
        self._root = root
        self._counts = checkpoint(self._count_rows())
        # Safe to collect: Spark's file index already holds every path on the driver, and this is a subset.
        self._odd = [row.file for row in self._counts.filter("NOT regular").collect()]
        if self._odd:
            files_df = self._reader(lenient=True).load(self._paths, "binaryFile")
            decoded_df = checkpoint(_decode_files(files_df, self._odd, raw_format))
            self._decoded = decoded_df.withColumn(
                "file", lit(self._odd)[col("file_no")]
            )
            status_df = self._decoded.filter("n_rows IS NOT NULL").selectExpr(
                "file", "n_rows AS n_decoded", "error"
            )
            self._outcomes = checkpoint(status_df)
        self.n_unreadable = (
            self.verdicts.filter("status <> 'ok'").count() if self._odd else 0
        )
        if self.n_unreadable:
            log.warning(
                "%d unreadable files of %s count as empty",
                self.n_unreadable,
                raw_format.table,
            )

    @property
    def verdicts(self) -> DataFrame:
        """Validation results per ``file``: its ``status`` (``ok`` or ``unreadable``) and ``n_rows`` or ``error``."""
        files_df = self._counts.selectExpr("file", "n_rows", "string(NULL) AS error")
        if self._odd:
            counts_df = self._counts.withColumn("regular", ~col("file").isin(self._odd))
            files_df = counts_df.join(self._outcomes, "file", "left").selectExpr(
                "file",
                "if(regular, n_rows, coalesce(n_decoded, 0)) AS n_rows",
                "if(regular OR n_decoded IS NOT NULL, error, 'the storage cannot deliver its bytes') AS error",
            )
        status_expr = "if(error IS NULL, 'ok', 'unreadable') AS status"
        return files_df.selectExpr("file", status_expr, "n_rows", "error")

    @property
    def traced(self) -> DataFrame:
        """The rows of all readable files, with their source ``file`` and a ``has_<column>`` flag per optional column.

        The fallback expression applies only when a file lacks the column, not when the column contains nulls.
        """
        schema = self._format.schema
        fallbacks = self._format.stand_ins
        regular_df = self._scan(lenient=False)
        if self._odd:
            regular_df = regular_df.filter(~col(_FILE_PATH_COLUMN).isin(self._odd))
        flag_exprs = (
            f"NOT ({name} <=> {_MISSING_SENTINELS[schema[name]]}) AS has_{name}"
            for name in fallbacks
        )
        df = regular_df.selectExpr(
            *self._format.stored, f"{_FILE_PATH_COLUMN} AS file", *flag_exprs
        )
        if self._odd:
            df = df.union(
                self._decoded.filter("n_rows IS NULL").selectExpr(*df.columns)
            )
        filled_columns = columns(
            **{
                name: f"if(has_{name}, {name}, {fallback})"
                for name, fallback in fallbacks.items()
            }
        )
        return (
            df.dropna(subset=list(self._format.key))
            .withColumns(filled_columns)
            .drop(*self._format.aliases)
        )

    @property
    def rows(self) -> DataFrame:
        """``traced`` with the declared columns only."""
        return self.traced.selectExpr(*self._format.schema)

    def _reader(self, lenient: bool) -> DataFrameReader:
        options = {
            "ignoreCorruptFiles": lenient,
            "parquet.page.verify-checksum.enabled": True,
        }
        return self._spark.read.options(
            **options, **({"basePath": self._root} if self._root else {})
        )

    def _scan(self, lenient: bool) -> DataFrame:
        schema = StructType.fromDDL(to_ddl(self._format.stored))
        for name in self._format.stand_ins:
            schema[name].metadata["EXISTS_DEFAULT"] = _MISSING_SENTINELS[
                self._format.schema[name]
            ]
        return self._reader(lenient).schema(schema).parquet(*self._paths)

    def _count_rows(self) -> DataFrame:
        """Count rows per file. A non-empty file is ``regular`` if Spark decodes as many rows as its footer reports."""
        scan_df = self._scan(lenient=True)
        files_df = self._reader(lenient=True).load(self._paths, "binaryFile")
        force_decode_expr = " + ".join(
            f"int({name} IS NULL)" for name in self._format.stored
        )
        return (
            scan_df.selectExpr(
                f"{_FILE_PATH_COLUMN} AS file", "1 AS promised", "0 AS decoded"
            )
            .union(
                scan_df.selectExpr(
                    _FILE_PATH_COLUMN, "0", f"int({force_decode_expr} >= 0)"
                )
            )
            .union(files_df.selectExpr(_FILE_PATH_COLUMN, "0", "0"))
            .groupBy("file")
            .agg(
                *aliased_columns(
                    n_rows="sum(promised)",
                    regular="sum(promised) > 0 AND sum(promised) = sum(decoded)",
                )
            )
        )
