"""Data lake layout: the location and partitioning of each table under the root directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from quotewright.sources import schemas, stored
from quotewright.sources.raw_files import RAW_FORMATS
from quotewright.sources.schemas import (
    BAR_KEY,
    SNAPSHOT_KEY,
    STORED_QUOTE_KEY,
    SYMBOL_KEY,
    Schema,
)
from quotewright.sources.tables import PartitionedTable, ManifestTable

SYMBOL_BUCKETS = 8
SNAPSHOT_BUCKETS = 4

# Raw data can have unbounded duplicates per key. Ending the sort key with ingest_seq spreads them across files.
_RAW_BAR_ORDER = [*BAR_KEY, "ingest_seq"]
_RAW_QUOTE_ORDER = [*STORED_QUOTE_KEY, "ingest_seq"]


def _month_partition(date_col: str = "date") -> dict[str, str]:
    return {"year_month": f"year({date_col}) * 100 + month({date_col})"}


def _bucket_partition(key: str, n_buckets: int) -> dict[str, str]:
    return {f"bucket_of_{n_buckets}": f"int(pmod(xxhash64({key}), {n_buckets}))"}


class Lake:
    """The raw and clean zones, audit tables, reports and streaming state under ``root``.

    Tables keyed by symbol are hash-partitioned into ``symbol_buckets`` buckets. Option snapshots are partitioned by
    date, then hashed by underlying into ``snapshot_buckets`` buckets. With more buckets, runs for a few symbols
    rewrite less data, but full runs write more files. Both counts are fixed after the first write, and different
    values are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        symbol_buckets: int = SYMBOL_BUCKETS,
        snapshot_buckets: int = SNAPSHOT_BUCKETS,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        by_symbol = _bucket_partition("symbol", symbol_buckets)
        by_month = _month_partition()
        by_day = {
            "date": "date",
            **(
                _bucket_partition("underlying", snapshot_buckets)
                if snapshot_buckets > 1
                else {}
            ),
        }
        by_batch = {**by_month, "batch_id": "batch_id"}
        by_symbol_month = {**by_symbol, **by_month}
        by_file = _bucket_partition("file", symbol_buckets)
        parquet, json = self._parquet, self._json

        def make_bar_table(
            name: str, schema: Schema, sort_cols: Sequence[str]
        ) -> ManifestTable:
            return ManifestTable(
                parquet(name, schema, by_symbol, "symbol", sort_cols),
                json(f"manifests/{name}", stored.BAR_MANIFESTS, by_symbol, "symbol"),
                SYMBOL_KEY,
                schemas.BAR_VALUE_COLUMNS,
                {"min_date": "min(date)", "max_date": "max(date)"},
            )

        self.raw_bars = make_bar_table("raw/bars", schemas.RAW_BARS, _RAW_BAR_ORDER)
        self.clean_bars = make_bar_table("clean/bars", schemas.BARS, BAR_KEY)
        self.raw_options = ManifestTable(
            parquet(
                "raw/options",
                stored.INGESTED_QUOTES,
                by_day,
                "underlying",
                _RAW_QUOTE_ORDER,
            ),
            json(
                "manifests/raw/options",
                stored.SNAPSHOT_MANIFESTS,
                by_month,
                "underlying",
            ),
            SNAPSHOT_KEY,
            list(schemas.QUOTES),
        )
        self.clean_options = ManifestTable(
            parquet(
                "clean/options",
                stored.CLEAN_OPTIONS,
                by_day,
                "underlying",
                STORED_QUOTE_KEY,
            ),
            json(
                "manifests/clean/options",
                stored.CLEAN_SNAPSHOT_MANIFESTS,
                by_month,
                "underlying",
            ),
            SNAPSHOT_KEY,
            list(schemas.CLEAN_QUOTES),
            {
                "n_with_moneyness": "count(moneyness)",
                "mean_moneyness": "avg(moneyness)",
            },
        )
        self.zones = (
            self.raw_bars,
            self.raw_options,
            self.clean_bars,
            self.clean_options,
        )
        self.clean_rates = parquet(
            "clean/rates", stored.RATES, {"year": "year(date)"}, "date"
        )
        self.bar_history = parquet(
            "history/bars", stored.BAR_HISTORY, by_symbol, "symbol"
        )

        self.file_verdicts = {
            table: json(f"audit/files/{table}", stored.FILE_AUDIT, by_file, "file")
            for table in RAW_FORMATS
        }
        self.failed_pulls = json(
            "audit/failed_pulls",
            stored.FAILED_PULLS,
            _month_partition("pulled_at"),
            "symbol",
        )
        self.skipped_responses = json(
            "audit/skipped_responses", stored.SKIPPED_RESPONSES, by_month, "underlying"
        )
        self.bar_verdicts = json(
            "audit/bar_verdicts", stored.BAR_VALIDATION_RESULTS, by_symbol, "symbol"
        )
        self.adj_close_checks = json(
            "audit/adj_close_checks", stored.ADJ_CLOSE_CHECKS, by_symbol, "symbol"
        )
        self.quarantine = parquet(
            "audit/quarantine", stored.QUARANTINE, by_day, "underlying"
        )
        self.quote_changes = parquet(
            "audit/quote_changes", stored.QUOTE_CHANGES, by_month, "underlying"
        )

        self.cleaning_summary = json(
            "reports/cleaning_summary", stored.CLEANING_SUMMARY, by_month, "underlying"
        )
        self.sanity_summary = json(
            "reports/sanity_summary", stored.SANITY_SUMMARY, by_month, "underlying"
        )
        self.moneyness_histogram = parquet(
            "reports/moneyness_histogram", stored.HISTOGRAM, by_month, "underlying"
        )
        self.missing_mid_heatmap = parquet(
            "reports/missing_mid_heatmap", stored.HEATMAP, by_month, "underlying"
        )
        self.open_interest = parquet(
            "reports/open_interest", stored.OPEN_INTEREST, by_month, "underlying"
        )
        self.daily_research = parquet(
            "reports/daily_research", stored.DAILY_RESEARCH, by_symbol, "symbol"
        )
        self.profile_summary = json(
            "reports/profiles",
            stored.PROFILE_SUMMARY,
            _bucket_partition("profile", 1),
            "profile",
        )
        self.model_scores = json(
            "reports/model_scores", stored.MODEL_SCORES, {"cutoff": "cutoff"}, "model"
        )

        self.latest_quotes = parquet(
            "live/latest_quotes",
            stored.LATEST_QUOTES,
            _month_partition("expiry"),
            "date",
        )
        self.quote_quality = parquet(
            "live/quote_quality",
            stored.QUOTE_QUALITY,
            _month_partition("received_day"),
            "n_rows",
        )
        self.parity_legs = parquet(
            "live/parity_legs", stored.PARITY_LEGS, by_batch, "date", _RAW_QUOTE_ORDER
        )
        self.parity_progress = parquet(
            "live/parity_progress", stored.PARITY_PROGRESS, by_month, "underlying"
        )
        self.parity_alerts = parquet(
            "live/parity_alerts", stored.PARITY_ALERTS, by_batch, "date"
        )
        self.standing_closes = parquet(
            "live/standing_closes", stored.LATEST_PRICE_STATE, by_symbol_month, "symbol"
        )
        self.latest_closes = parquet(
            "live/latest_closes", stored.LATEST_PRICES, by_symbol, "symbol"
        )
        self.return_alerts = parquet(
            "live/return_alerts", stored.RETURN_ALERTS, {"year": "year(date)"}, "symbol"
        )
        self.standing_adj_closes = parquet(
            "live/standing_adj_closes",
            stored.LATEST_PRICE_STATE,
            by_symbol_month,
            "symbol",
        )
        self.ewma_volatility = parquet(
            "live/ewma_volatility", stored.EWMA_STATE, by_symbol, "symbol"
        )
        self.checked_quotes = parquet(
            "live/checked_quotes", stored.CHECKED_QUOTES, by_day, "underlying"
        )
        self.checked_closes = parquet(
            "live/checked_closes", stored.LATEST_PRICE_STATE, by_month, "symbol"
        )
        self.snapshot_checks = parquet(
            "live/snapshot_checks", stored.SNAPSHOT_CHECKS, by_month, "underlying"
        )

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because it is only valid with them."""
        return f"{self.root}/checkpoints/{stream_name}"

    def stage_marker(self, run_id: str, stage: str) -> str:
        """Return the path of the empty marker file that indicates a run's stage has completed."""
        return f"{self.root}/runs/{run_id}/{stage}.done"

    def _parquet(
        self,
        name: str,
        schema: Schema,
        partitions: Mapping[str, str],
        required_col: str,
        sort_cols: Sequence[str] = (),
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partitions,
            required_col,
            sort_cols,
        )

    def _json(
        self,
        name: str,
        schema: Schema,
        partitions: Mapping[str, str],
        required_col: str,
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partitions,
            required_col,
            format="json",
        )
