"""The end-to-end daily pipeline, from landed vendor data to the sanity report."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from quotewright.functions.calendar import TradingCalendar
from quotewright.jobs import clean, ingest, report
from quotewright.operators import quotes
from quotewright.operators.census import take_census
from quotewright.operators.profiles import DEFAULT_PROFILE, QualityProfile
from quotewright.operators.sessions import ALL_SESSIONS, Selection, filter_symbol
from quotewright.runtime import run_concurrently
from quotewright.sources.lake import Lake
from quotewright.sources.paths import create_marker, path_exists
from quotewright.sources.schemas import SNAPSHOT_KEY

log = logging.getLogger(__name__)


@dataclass
class DailyRun:
    """Runs the pipeline stages in dependency order. Stages share data only through the lake.

    Each completed stage writes a marker keyed by the run timestamp. Restarting an interrupted run with the same
    ``run_ts`` skips those stages. A different ``run_ts`` reruns them, which is idempotent for the zones.
    """

    landed_bars: DataFrame
    landed_chains: DataFrame
    calendar: TradingCalendar
    lake: Lake
    run_ts: datetime
    selection: Selection = ALL_SESSIONS
    profile: QualityProfile = DEFAULT_PROFILE

    def run(self) -> DataFrame:
        """Run all pending stages and return ``outcome``."""
        run_concurrently(
            self.lake.spark,
            lambda: self._run_stages(self.ingest_bars, self.clean_bars),
            lambda: self._run_stages(self.ingest_options, self.summarize_cleaning),
        )
        self._run_stages(self.clean_options, self.check_snapshots)
        return self.outcome()

    def ingest_bars(self) -> None:
        """Ingest landed pulls into the raw bar zone."""
        ingest.ingest_bars(
            self.landed_bars, self.calendar, self.lake, self.selection.symbol
        )

    def clean_bars(self) -> None:
        """Clean raw bars into the clean bar zone. Underlyings without bars are flagged later by the report."""
        raw_bars = filter_symbol(self.lake.raw_bars.read(), self.selection.symbol)
        clean.clean_bars(raw_bars, self.calendar, self.lake, profile=self.profile)

    def ingest_options(self) -> None:
        """Ingest landed responses into the raw option zone."""
        ingest.ingest_options(
            self.landed_chains, self.calendar, self.lake, self.selection
        )

    def summarize_cleaning(self) -> None:
        """Compute the cleaning summary from the raw option zone and upsert it."""
        summary = quotes.cleaning_summary(
            self._raw_quotes(), self._snapshots(), self.profile.keep_unknown_liquidity
        )
        self.lake.cleaning_summary.upsert(summary, SNAPSHOT_KEY)

    def clean_options(self) -> None:
        """Build the clean option zone from the raw option zone and the clean bars."""
        raw = self._raw_quotes()
        with take_census(raw) as stats:
            clean.clean_snapshots(
                raw,
                stats,
                self.lake.clean_bars.read(),
                self.lake,
                self._snapshots(),
                self.profile,
            )

    def check_snapshots(self) -> None:
        """Validate both clean zones and write the sanity report."""
        report.check_snapshots(self.lake, self._snapshots(), self.run_ts, self.profile)

    def outcome(self) -> DataFrame:
        """Return one row per attempted snapshot, joined from the stored manifests and reports."""
        raw_counts = self._selected(self.lake.raw_options.manifests.read()).selectExpr(
            *SNAPSHOT_KEY, "n_rows AS raw_rows"
        )
        return (
            raw_counts.join(
                self.lake.clean_options.manifests.read(), SNAPSHOT_KEY, "left"
            )
            .join(report.read_sanity_overview(self.lake), SNAPSHOT_KEY, "left")
            .selectExpr(
                *SNAPSHOT_KEY,
                "if(raw_rows = 0, 'empty_raw', 'ok') AS status",
                "raw_rows",
                "n_rows AS clean_rows",
                "coalesce(n_bars, 0L) AS n_bars",
                "spot",
                "mean_moneyness",
                "coalesce(n_flags, 0L) AS n_flags",
            )
        )

    def _run_stages(self, *stages: Callable[[], None]) -> None:
        run_id = f"{self.run_ts:%Y%m%dT%H%M%S.%f}-{zlib.crc32(repr((self.selection, self.profile)).encode()):08x}"
        for stage in stages:
            marker = self.lake.stage_marker(run_id, stage.__name__)
            if path_exists(self.lake.spark, marker):
                log.info("%s was finished before", stage.__name__)
                continue
            stage()
            create_marker(self.lake.spark, marker)
            log.info("%s is finished", stage.__name__)

    def _selected(self, df: DataFrame) -> DataFrame:
        return self.selection.select(df, self.calendar)

    def _raw_quotes(self) -> DataFrame:
        return self._selected(
            self.lake.raw_options.table.read_partitions_of(self._snapshots())
        )

    def _snapshots(self) -> DataFrame:
        return self._selected(self.lake.raw_options.manifests.read()).selectExpr(
            *SNAPSHOT_KEY
        )
