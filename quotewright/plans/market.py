"""Shared input and derived DataFrames for the queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.calendar import TradingCalendar
from quotewright.models.features import daily_inputs
from quotewright.operators import (
    bars,
    books,
    pricing,
    quotes,
    research,
    surface,
    volatility,
)
from quotewright.operators.census import SnapshotStats, snapshot_sizes
from quotewright.operators.sessions import ALL_SESSIONS
from quotewright.runtime import (
    checkpoint,
    partition_by_size,
    run_concurrently,
    new_scratch_dir,
)
from quotewright.sources import inputs
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import SNAPSHOT_KEY

# Spark config key for a published lake's root. If set, queries read its clean zones instead of re-cleaning raw tables.
PUBLISHED_LAKE_SETTING = "spark.quotewright.publishedLake"


class MarketData:
    """Access to a directory of input tables and their derived DataFrames, each built lazily on first use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, published: Lake | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        # Empty scratch lake on shared storage, for queries that run a job and read back its output.
        self.lake = Lake(spark, new_scratch_dir(spark))
        published_root = spark.conf.get(PUBLISHED_LAKE_SETTING, None)
        self._published = published or (
            Lake(spark, published_root) if published_root else None
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table without transformations."""
        return inputs.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> inputs.TableStream:
        """Read an input table as a file stream."""
        return inputs.stream_table(
            self.spark, self.data_dir, name, self.lake.file_verdicts.get(name)
        )

    @cached_property
    def delivered_bars(self) -> DataFrame:
        """Rows from all readable raw bar files; the source for all derived bar DataFrames."""
        path = inputs.table_path(self.data_dir, "raw_bars")
        return inputs.scan_bars(self.spark, path, self.lake.file_verdicts["raw_bars"])

    @cached_property
    def delivered_quotes(self) -> DataFrame:
        """Rows from all readable raw quote files; the source for all derived quote DataFrames."""
        path = inputs.table_path(self.data_dir, "raw_options")
        return inputs.scan_option_snapshots(
            self.spark, path, self.lake.file_verdicts["raw_options"]
        )

    @cached_property
    def calendar(self) -> TradingCalendar:
        """Trading calendar of the default exchange."""
        return TradingCalendar.from_table(self.table("exchange_closures"))

    @cached_property
    def raw_bars(self) -> DataFrame:
        """All raw bars, with NaN and infinite values replaced by null."""
        return bars.conform_bars(self.delivered_bars)

    @cached_property
    def bars(self) -> DataFrame:
        """Clean bars, read from the published lake if one is configured."""
        if self._published:
            return self._published.clean_bars.require()
        return bars.clean_bars(self.raw_bars, self.calendar)

    @cached_property
    def returns(self) -> DataFrame:
        """Adjusted-close log returns, in size-bounded partitions by symbol that downstream windows reuse."""
        return self._returns_of(self.bars)

    @cached_property
    def traded_bars(self) -> DataFrame:
        """Clean bars filtered to the symbols traded in the books."""
        return books.filter_traded_symbols(self.bars, self.table("option_trades"))

    @cached_property
    def traded_returns(self) -> DataFrame:
        """``returns`` for the symbols traded in the books."""
        return self._returns_of(self.traded_bars)

    def _returns_of(self, clean_bars: DataFrame) -> DataFrame:
        n_bars = (self.bars if self._published else self.delivered_bars).count()
        return volatility.adjusted_log_returns(
            partition_by_size(clean_bars, n_bars, "symbol")
        )

    @cached_property
    def raw_quotes(self) -> DataFrame:
        """All raw quotes, with NaN and infinite values replaced by null."""
        return quotes.conform_quotes(self.delivered_quotes)

    @cached_property
    def quotes_and_bars(self) -> list[DataFrame]:
        """``delivered_quotes`` and the clean ``bars``, built concurrently."""
        return run_concurrently(
            self.spark, lambda: self.delivered_quotes, lambda: self.bars
        )

    @cached_property
    def census(self) -> SnapshotStats:
        """Snapshot keys and size statistics."""
        if self._published:
            return SnapshotStats(self._published.clean_options.manifests.read())
        return SnapshotStats(checkpoint(snapshot_sizes(self.delivered_quotes)))

    @cached_property
    def expected_snapshots(self) -> DataFrame:
        """Every combination of underlying and session in the snapshots' date range."""
        return ALL_SESSIONS.requested(self.census.snapshots, self.calendar)

    @cached_property
    def closes(self) -> DataFrame:
        """Clean bars used to look up spot prices for the quotes."""
        snapshot_stats, clean_bars = run_concurrently(
            self.spark, lambda: self.census, lambda: self.bars
        )
        return snapshot_stats.closes(clean_bars)

    @cached_property
    def quotes(self) -> DataFrame:
        """Clean quotes, for queries that do not need a spot price."""
        if self._published:
            return self._published.clean_options.require().drop("moneyness")
        return quotes.clean_quotes(self.delivered_quotes, self.census)

    @cached_property
    def traded_quotes(self) -> DataFrame:
        """Clean quotes required by the books, prefiltered to avoid cleaning the full dataset."""
        return self.traded_quotes_of()

    def traded_quotes_of(self, snapshots: DataFrame | None = None) -> DataFrame:
        """Return ``traded_quotes``, optionally limited to ``snapshots``. The filter is applied before any shuffle."""
        quotes_df = (
            self.quotes
            if self._published
            else quotes.candidate_quotes(self.delivered_quotes)
        )
        if snapshots is not None:
            quotes_df = quotes_df.join(snapshots, SNAPSHOT_KEY, "left_semi")
        traded_df = books.prefilter_traded_quotes(
            quotes_df, self.table("option_trades")
        )
        return (
            traded_df if self._published else quotes.dedupe_max_open_interest(traded_df)
        )

    @cached_property
    def options(self) -> DataFrame:
        """Clean quotes enriched with spot price and moneyness."""
        closes = self.closes
        return quotes.derive_option_fields(self.quotes, closes)

    @cached_property
    def greeks(self) -> DataFrame:
        """Unexpired options with model prices and Greeks."""
        return pricing.option_greeks(self.options, self.table("bill_rates"))

    @cached_property
    def at_the_money(self) -> DataFrame:
        """The at-the-money strike of every expiry."""
        return surface.at_the_money(self.options)

    @cached_property
    def implied(self) -> DataFrame:
        """Constant-maturity implied volatility per snapshot."""
        return surface.constant_maturity_iv(self.at_the_money)

    @cached_property
    def daily_inputs(self) -> DataFrame:
        """Daily model features and targets."""
        reference_tables = (
            self.table(name)
            for name in ("index_levels", "earnings_events", "macro_events")
        )
        return daily_inputs(self.returns, *reference_tables)

    @cached_property
    def research(self) -> DataFrame:
        """Latest research metrics per symbol."""
        reference_tables = self.table("index_levels"), self.table("earnings_events")
        return research.daily_research_table(
            self.returns, self.implied, *reference_tables
        )

    @property
    def score_lake(self) -> Lake:
        """Lake for model scores. Prefers the published lake so that scores accumulate across runs."""
        return self._published or self.lake
