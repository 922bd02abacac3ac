"""Partitioned Parquet and JSON tables that support upserts and replacing rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.expressions import columns, aliased_columns
from quotewright.functions.joins import null_safe_join
from quotewright.runtime import cached, run_concurrently
from quotewright.sources.paths import create_marker, glob_paths, path_exists
from quotewright.sources.schemas import Schema, to_ddl, empty_frame

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LAYOUT_MARKER = "_PARTITIONED_BY."


def _partition_path_expr(partition_columns: Iterable[str]) -> str:
    """Build the SQL expression for a row's partition directory, such as ``date=2025-01-02``."""
    return " || '/' || ".join(f"'{name}=' || {name}" for name in partition_columns)


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based table that is only modified through Spark partition overwrites.

    Each partition holds many symbols, since partitioning by symbol would create millions of small files. Replacing
    rows lists, reads and rewrites only the affected partitions. A partition that loses all its rows is
    overwritten with an empty file. Concurrent writers are not supported.

    ``partitions`` maps each partition column to a SQL expression, which must evaluate to a date or an integer.
    ``required`` names a non-nullable column that is not a partition column. If ``order`` is set, rows are
    range-partitioned and sorted so that files are of similar size even when symbols are skewed.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitions: Mapping[str, str]
    required: str
    order: Sequence[str] = ()
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._rows(self._open([self.path] if self.exists() else []))

    def read_partitions_of(
        self, keys_df: DataFrame, levels: int | None = None
    ) -> DataFrame:
        """Read the partitions that ``keys_df`` maps to, using all partition columns or only the first ``levels``."""
        return (
            self._rows(self._open_folders(self._folders_of(keys_df, levels)))
            if self.exists()
            else self.read()
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, scanning only the partitions that can contain them."""
        return null_safe_join(
            self.read_partitions_of(keys_df), keys_df, keys_df.columns, "left_semi"
        )

    def salvage(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read_matching``, but ignore corrupt files. The caller must validate the result against a manifest."""
        df = self._rows(
            self._open_folders(self._folders_of(keys_df), ignoreCorruptFiles="true")
        )
        return df.join(keys_df, keys_df.columns, "left_semi")

    def read_for_update(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read_matching``, but recover any interrupted write first so the writer never sees partial data."""
        self.finish_interrupted_write()
        return self.read_matching(keys_df)

    def finish_interrupted_write(self) -> None:
        """Reapply a write whose process crashed after staging its new partitions.

        Spark deletes a partition before moving its replacement into place, so a crash in between can lose rows
        that the write should have left unchanged.
        """
        if path_exists(self.spark, f"{self._pending}/_SUCCESS"):
            self._apply_pending()

    def replace(
        self, df: DataFrame, keys_df: DataFrame, in_ranges: bool = False
    ) -> None:
        """Replace the existing rows that match ``keys_df`` with ``df``.

        ``keys_df`` must cover every row of ``df``. Keys with no new rows are deleted. Set ``in_ranges`` if ``df`` is
        already range-partitioned by ``ranges_of``, so that the initial write can skip a shuffle.
        """
        new_df = self._placed(df)
        if not self.exists():
            self._write(new_df if in_ranges else self._shuffled(new_df))
            return
        self.finish_interrupted_write()
        with cached(keys_df):
            partition_dirs = self._folders_of(keys_df)
            unchanged_df = null_safe_join(
                self._rows(self._open_folders(partition_dirs)),
                keys_df,
                keys_df.columns,
                "left_anti",
            )
            self._overwrite(
                self._existing(partition_dirs),
                self._confined(new_df, partition_dirs).unionByName(
                    self._placed(unchanged_df)
                ),
            )

    def ranges_of(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Add the partition columns, then range-partition by them and ``key_columns`` to match the file layout."""
        return self._with_partitions(df).repartitionByRange(
            *dict.fromkeys([*self.partitions, *key_columns])
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows that match on ``key_columns``."""
        if not self.exists():
            self.replace_partitions(df)
            return
        self.finish_interrupted_write()
        with cached(df):
            self.replace(df, df.selectExpr(*key_columns))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. The old rows stay readable until the new ones are fully staged."""
        self.finish_interrupted_write()
        self._overwrite(self._existing(), self._placed(df))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that ``df`` has rows for."""
        self.finish_interrupted_write()
        self._write(self._shuffled(self._placed(df)))

    @property
    def _derived(self) -> list[str]:
        return [name for name in self.partitions if name not in self.schema]

    @property
    def _sort_key(self) -> list[str]:
        return list(dict.fromkeys([*self.partitions, *self.order]))

    @property
    def _options(self) -> dict[str, str]:
        return _JSON_OPTIONS if self.format == "json" else {}

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/rows"

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        missing_columns = [name for name in self._derived if name not in df.columns]
        return (
            df.selectExpr(
                "*", *(f"{self.partitions[name]} AS {name}" for name in missing_columns)
            )
            if missing_columns
            else df
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return self._with_partitions(df).selectExpr(*self.schema, *self._derived)

    def _rows(self, df: DataFrame) -> DataFrame:
        return df.filter(f"{self.required} IS NOT NULL").selectExpr(*self.schema)

    def _folders_of(self, keys_df: DataFrame, levels: int | None = None) -> list[str]:
        """Collect the partition directories of ``keys_df``: at most one short string per day and bucket."""
        partitions_df = keys_df.select(
            *aliased_columns(**self.partitions)[:levels]
        ).distinct()
        return sorted(
            partition_dir
            for (partition_dir,) in partitions_df.selectExpr(
                _partition_path_expr(partitions_df.columns)
            ).collect()
        )

    def _confined(self, df: DataFrame, partition_dirs: Sequence[str]) -> DataFrame:
        """Fail the write on any row outside ``partition_dirs``, since it would overwrite the rest of its partition."""
        path_expr = _partition_path_expr(self.partitions)
        is_allowed = (
            f"{path_expr} IN ({', '.join(map(repr, partition_dirs))})"
            if partition_dirs
            else "false"
        )
        guard_expr = f"if({is_allowed}, {self.required}, raise_error('no key covers the rows for ' || {path_expr}))"
        return df.withColumns(columns(**{self.required: guard_expr}))

    def _check_layout(self) -> str:
        """Raise if the table was written with different partition columns; otherwise return the layout marker path."""
        marker_prefix = f"{self.path}/{_LAYOUT_MARKER}"
        layout = ".".join(self.partitions)
        for marker_path in glob_paths(self.spark, f"{marker_prefix}*"):
            if (stored_layout := marker_path.rpartition(_LAYOUT_MARKER)[2]) != layout:
                raise ValueError(
                    f"{self.path} is partitioned by {stored_layout}, not by {layout}"
                )
        return marker_prefix + layout

    def _open(self, paths: list[str], **options: str) -> DataFrame:
        """Load the files at or under ``paths``, with partition columns discovered from the directory names."""
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.load(
            paths,
            self.format,
            to_ddl(self.schema),
            basePath=self.path,
            **self._options | options,
        )

    def _existing(self, partition_dirs: Sequence[str] | None = None) -> list[str]:
        """List the existing partitions with a single glob, optionally restricted to ``partition_dirs``."""
        self._check_layout()
        if partition_dirs == []:
            return []
        levels = [f"{name}=*" for name in self.partitions]
        if partition_dirs:
            top_level_dirs = ",".join(
                sorted(
                    {
                        partition_dir.partition("/")[0]
                        for partition_dir in partition_dirs
                    }
                )
            )
            levels = [
                "{" + top_level_dirs + "}",
                *levels[1 : partition_dirs[0].count("/") + 1],
            ]
        paths = glob_paths(self.spark, "/".join([self.path, *levels]))
        existing_dirs = {"/".join(path.split("/")[-len(levels) :]) for path in paths}
        return sorted(
            existing_dirs
            if partition_dirs is None
            else existing_dirs.intersection(partition_dirs)
        )

    def _open_folders(self, partition_dirs: Sequence[str], **options: str) -> DataFrame:
        return self._open(
            [
                f"{self.path}/{partition_dir}"
                for partition_dir in self._existing(partition_dirs)
            ],
            **options,
        )

    def _overwrite(self, partition_dirs: Sequence[str], df: DataFrame) -> None:
        """Overwrite the existing ``partition_dirs`` with ``df``, creating any new partitions it has rows for."""
        if not partition_dirs:
            self._write(self._shuffled(df))
            return
        df.write.parquet(self._pending, "overwrite")
        emptied_dirs = set(partition_dirs).difference(
            self._folders_of(self._read_pending())
        )
        run_concurrently(
            self.spark,
            *(
                partial(self._write_nothing, f"{self.path}/{partition_dir}")
                for partition_dir in emptied_dirs
            ),
        )
        self._apply_pending()

    def _read_pending(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self._pending)

    def _apply_pending(self) -> None:
        self._write(self._shuffled(self._placed(self._read_pending())))
        self._write_nothing(self._pending)

    def _write_nothing(self, path: str) -> None:
        writer = empty_frame(self.spark, self.schema).drop(*self.partitions).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
            path, self.format, "overwrite"
        )

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition to avoid small files while still splitting large partitions across several files."""
        return (
            df.repartitionByRange(*self._sort_key)
            if self.order
            else df.hint("rebalance", *self.partitions)
        )

    def _write(self, df: DataFrame) -> None:
        layout_marker = self._check_layout()
        sorted_df = df.sortWithinPartitions(*self._sort_key)
        writer = sorted_df.write.options(
            partitionOverwriteMode="dynamic", **self._options
        )
        writer.save(self.path, self.format, "overwrite", list(self.partitions))
        create_marker(self.spark, layout_marker)


@dataclass(frozen=True)
class ManifestTable:
    """A table whose rows are replaced by key, with one JSON manifest record per key.

    ``unit`` holds the key columns, which identify a symbol's history or an underlying's snapshot. Manifests are
    written last, from the rows read back, so they describe data that was actually stored. ``published`` are the
    columns listed in the manifest; the table may also have lineage columns. ``facts`` are extra manifest aggregates.
    """

    table: PartitionedTable
    manifests: PartitionedTable
    unit: list[str]
    published: Sequence[str]
    facts: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read()

    def require(self) -> DataFrame:
        """Like ``read``, but raise ``FileNotFoundError`` if the table does not exist."""
        if not self.table.exists():
            raise FileNotFoundError(f"nothing is published at {self.table.path}")
        return self.read()

    def publish(
        self, df: DataFrame, keys_df: DataFrame, in_ranges: bool = False
    ) -> None:
        """Replace the rows matching ``keys_df`` with ``df``. Keys with no rows are cleared but still get a manifest."""
        with cached(keys_df):
            self.table.replace(df, keys_df, in_ranges)
            self.refresh_manifests(keys_df)

    def refresh_manifests(self, keys_df: DataFrame) -> None:
        """Rebuild the manifests for ``keys_df`` from the stored rows. The keys must be distinct."""
        with cached(keys_df):
            self.manifests.replace(
                self.describe(self.table.read_partitions_of(keys_df), keys_df), keys_df
            )

    def describe(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Build a manifest record for each key in ``keys_df``."""
        stats_df = df.groupBy(*self.unit).agg(
            *aliased_columns(n_rows="count(*)", **self.facts)
        )
        count_columns = [name for name, dtype in stats_df.dtypes if dtype == "bigint"]
        cols_expr = f"array({', '.join(map(repr, self.published))}) AS cols"
        return (
            keys_df.join(stats_df, self.unit, "left")
            .fillna(0, count_columns)
            .selectExpr("*", cols_expr)
        )

    def audit(self) -> DataFrame:
        """Return the keys whose row count differs from the manifest, e.g. after a crash between the two writes."""
        return self._compare(self.read(), self.manifests.read()).filter(
            "NOT (stored_rows <=> manifest_rows)"
        )

    def unpublished(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys in ``keys_df`` whose manifest is missing or does not match the stored row count."""
        counts_df = self._compare(
            self.table.read_partitions_of(keys_df),
            self.manifests.read_partitions_of(keys_df),
        )
        return keys_df.join(
            counts_df.filter("stored_rows = manifest_rows"), self.unit, "left_anti"
        )

    def _compare(self, df: DataFrame, manifests_df: DataFrame) -> DataFrame:
        stored_counts_df = df.groupBy(*self.unit).agg(
            *aliased_columns(stored_rows="count(*)")
        )
        manifest_counts_df = manifests_df.selectExpr(
            *self.unit, "n_rows AS manifest_rows"
        )
        return stored_counts_df.join(manifest_counts_df, self.unit, "full").fillna(
            0, ["stored_rows"]
        )
