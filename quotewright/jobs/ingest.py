"""Ingest landed vendor data into the raw zones and the merged bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.values import conform_to_schema
from quotewright.operators import vendor_bars, vendor_chains
from quotewright.operators.census import take_census
from quotewright.operators.sessions import ALL_SESSIONS, Selection, filter_symbol
from quotewright.runtime import cached, checkpoint, run_concurrently
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from quotewright.sources.tables import ManifestTable


def ingest_bars(
    landed: DataFrame, calendar: TradingCalendar, lake: Lake, symbol: str | None = None
) -> None:
    """Overwrite the raw bars of each pulled symbol with its latest valid pull.

    An empty pull writes a manifest with a row count of zero. A pull with missing columns is recorded in
    ``lake.failed_pulls`` and has no other effect. Each bar's line number in its pull is stored as ``ingest_seq``.
    """
    pulls = checkpoint(vendor_bars.normalize_bar_columns(filter_symbol(landed, symbol)))
    latest_pulls = lake.raw_bars.table.ranges_of(
        vendor_bars.latest_valid_pulls(pulls), "symbol"
    )
    bars = vendor_bars.conform_vendor_bars(latest_pulls, calendar).selectExpr(
        "*", "bigint(line) AS ingest_seq"
    )
    symbols = (
        pulls.filter("status <> 'missing_columns'").selectExpr("symbol").distinct()
    )
    run_concurrently(
        lake.spark,
        lambda: lake.failed_pulls.upsert(
            vendor_bars.invalid_pulls(pulls), ["pull_id", "pulled_at"]
        ),
        lambda: lake.raw_bars.publish(bars, symbols, in_ranges=True),
    )


def ingest_options(
    landed: DataFrame,
    calendar: TradingCalendar,
    lake: Lake,
    selection: Selection = ALL_SESSIONS,
    merge: bool = False,
) -> None:
    """Overwrite each selected raw snapshot with its latest non-empty pull, deduplicated by contract.

    Every attempted snapshot gets a manifest, but a snapshot with no new records keeps its existing data. Unreadable
    responses are recorded in ``lake.skipped_responses``. With ``merge``, existing rows are deduplicated together
    with the new ones, so ``landed`` can be any subset of the responses, in any order.
    """
    zone = lake.raw_options
    responses = selection.select(landed, calendar, "trade_date")
    with cached(
        vendor_chains.normalize_option_chain(responses.dropDuplicates(["response_id"]))
    ) as chains:
        quotes = vendor_chains.delivered_quotes(chains)
        with take_census(quotes) as stats:
            snapshots = stats.snapshots
            candidates = (
                quotes.unionByName(
                    zone.table.read_for_update(snapshots).drop("ingest_seq")
                )
                if merge
                else quotes
            )
            latest_quotes = vendor_chains.keep_latest_pull(candidates)
            if not stats.is_skewed:
                latest_quotes = zone.table.ranges_of(latest_quotes, "underlying")
            deduped = vendor_chains.dedupe_first_seen(
                latest_quotes, () if stats.is_skewed else zone.table.partitions
            )
            run_concurrently(
                lake.spark,
                lambda: lake.skipped_responses.upsert(
                    vendor_chains.skipped_responses(chains), ["response_id", "date"]
                ),
                lambda: zone.table.replace(
                    deduped, snapshots, in_ranges=not stats.is_skewed
                ),
            )
    zone.refresh_manifests(
        responses.selectExpr("underlying", "trade_date AS date").distinct()
    )


def merge_bar_pulls(landed: DataFrame, calendar: TradingCalendar, lake: Lake) -> None:
    """Upsert pulls into the bar history: insert new dates and keep the latest version of existing ones.

    Each merged pull is tracked by a marker row with a null date, stored with the symbol's bars. Bars and markers are
    replaced in a single write, so a pull that is redelivered or retried after a failure is counted only once.
    """
    history = lake.bar_history
    pulls = vendor_bars.normalize_bar_columns(landed).filter("status = 'ok'")
    with cached(pulls.selectExpr("symbol").distinct()) as symbols:
        existing = history.read_for_update(symbols)
        pull_markers = existing.filter("date IS NULL").selectExpr("symbol", "pull_id")
        new_pulls = pulls.join(pull_markers, "pull_id", "left_anti")
        bars = vendor_bars.daily_bars_per_pull(new_pulls, calendar).unionByName(
            existing.filter("date IS NOT NULL")
        )
        all_markers = pull_markers.union(
            pulls.selectExpr("symbol", "pull_id")
        ).distinct()
        history.replace(
            vendor_bars.merge_history(bars).unionByName(
                all_markers, allowMissingColumns=True
            ),
            symbols,
        )


def read_bar_history(lake: Lake) -> DataFrame:
    """Read the merged bars with their source pull, the number of pulls covering the date, and a ``revised`` flag."""
    bars = lake.bar_history.read().filter("date IS NOT NULL")
    revised_expr = "coalesce(min_close < max_close, false) AS revised"
    return bars.selectExpr(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "pull_id", "n_pulls", revised_expr
    )


def import_rows(rows: DataFrame, zone: ManifestTable) -> None:
    """Publish prebuilt raw rows, such as an archive export, overwriting the units they cover."""
    with cached(conform_to_schema(rows, zone.table.schema)) as conformed:
        zone.publish(conformed, conformed.selectExpr(*zone.unit).distinct())
