"""Write the cleaning summary, the sanity report and model scores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import columns, literal, aliased_columns
from quotewright.functions.values import conform_to_schema
from quotewright.operators import chain_profile, continuity, parity, quotes
from quotewright.operators.census import SnapshotStats, snapshot_sizes
from quotewright.operators.profiles import DEFAULT_PROFILE, QualityProfile
from quotewright.operators.sessions import ALL_SESSIONS, Selection
from quotewright.runtime import broadcast_if_small, cached, checkpoint, run_concurrently
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import BAR_KEY, QUOTE_KEY, SNAPSHOT_KEY
from quotewright.sources.stored import (
    MODEL_SCORES,
    PROFILE_COUNTS,
    SANITY_CHECKS,
    SANITY_SUMMARY,
)
from quotewright.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

NO_BARS_MESSAGE = "no clean bars for this underlying"
NO_SNAPSHOT_MESSAGE = "no clean snapshot was published for this date"
ROW_COUNT_MISMATCH_MESSAGE = "%d rows can be read, but the manifest promises %d"


def cleaning_summary(
    raw: DataFrame,
    calendar: TradingCalendar,
    lake: Lake,
    selection: Selection = ALL_SESSIONS,
    listing: DataFrame | None = None,
    profile: QualityProfile = DEFAULT_PROFILE,
) -> None:
    """Write the number of raw quotes matched by each cleaning rule, per requested snapshot.

    Pass a ``listing`` of all raw snapshots, such as a zone's manifests, to avoid a full scan of ``raw``.
    """
    requested = selection.requested(
        checkpoint(snapshot_sizes(raw)) if listing is None else listing, calendar
    )
    selected = quotes.conform_quotes(selection.select(raw, calendar))
    lake.cleaning_summary.upsert(
        quotes.cleaning_summary(selected, requested, profile.keep_unknown_liquidity),
        SNAPSHOT_KEY,
    )


def _as_struct(check_name: str, results: DataFrame, key_cols: list[str]) -> DataFrame:
    return checkpoint(
        results.selectExpr(
            *key_cols, f"struct({', '.join(SANITY_CHECKS[check_name])}) AS {check_name}"
        )
    )


def _row_count_error(actual_col: str, expected_col: str) -> str:
    """Build a SQL expression that yields an error message if the readable row count differs from the manifest."""
    n_rows = f"coalesce({actual_col}, 0)"
    return f"if({n_rows} <> {expected_col}, format_string('{ROW_COUNT_MISMATCH_MESSAGE}', {n_rows}, {expected_col}), NULL)"


def _check_histories(
    lake: Lake, symbols: DataFrame, bars: DataFrame, profile: QualityProfile
) -> DataFrame:
    """Return ``spot_continuity`` and any ``bar_damage`` error for each underlying with clean bars or a manifest."""
    results = _as_struct(
        "spot_continuity",
        continuity.spot_continuity(bars, profile.max_daily_return),
        ["symbol"],
    )
    error_expr = f"{_row_count_error('spot_continuity.n_rows', 'n_rows')} AS bar_damage"
    joined = results.join(
        lake.clean_bars.manifests.read_partitions_of(symbols), "symbol", "full"
    )
    return joined.selectExpr("symbol AS underlying", "spot_continuity", error_expr)


def _check_chains(
    lake: Lake, requested: DataFrame, bars: DataFrame, profile: QualityProfile
) -> DataFrame:
    """Return the ``spot``, counts, parity result and any ``chain_damage`` error for each requested snapshot.

    Also writes the chart tables. The zone is scanned and shuffled once, and all five outputs reuse the cached rows.
    """
    manifests = lake.clean_options.manifests.read_partitions_of(requested).selectExpr(
        *SNAPSHOT_KEY, "n_rows"
    )
    expected_counts = checkpoint(requested.join(manifests, SNAPSHOT_KEY, "left"))
    stats = SnapshotStats(expected_counts)
    closes = stats.closes(bars)
    readable_rows = lake.clean_options.table.salvage(
        broadcast_if_small(requested, stats.n_snapshots)
    )
    with cached(
        stats.colocate(
            readable_rows.selectExpr(*QUOTE_KEY, "mid", "open_interest", "moneyness")
        )
    ) as options:
        counts = _as_struct(
            "options_counts", chain_profile.counts_summary(options), SNAPSHOT_KEY
        )
        error_expr = (
            f"{_row_count_error('options_counts.total_rows', 'n_rows')} AS chain_damage"
        )
        reconciled = checkpoint(
            expected_counts.join(counts, SNAPSHOT_KEY, "left").selectExpr(
                "*", error_expr
            )
        )
        valid_keys = broadcast_if_small(
            reconciled.filter("chain_damage IS NULL").selectExpr(*SNAPSHOT_KEY),
            stats.n_snapshots,
        )

        def check_parity() -> DataFrame:
            summary = parity.parity_summary(
                options, closes, requested, profile.parity_tolerance
            )
            return _as_struct("parity", summary, SNAPSHOT_KEY)

        def write_chart(
            table: PartitionedTable, build_chart: Callable[[DataFrame], DataFrame]
        ) -> None:
            table.replace(
                build_chart(options).join(valid_keys, SNAPSHOT_KEY, "left_semi"),
                requested,
            )

        parity_results, *_ = run_concurrently(
            lake.spark,
            check_parity,
            partial(
                write_chart, lake.moneyness_histogram, chain_profile.moneyness_histogram
            ),
            partial(
                write_chart, lake.missing_mid_heatmap, chain_profile.missing_mid_heatmap
            ),
            partial(
                write_chart, lake.open_interest, chain_profile.open_interest_by_expiry
            ),
        )
    return quotes.attach_spot(reconciled, closes).join(parity_results, SNAPSHOT_KEY)


def check_snapshots(
    lake: Lake,
    requested: DataFrame,
    run_ts: datetime,
    profile: QualityProfile = DEFAULT_PROFILE,
) -> None:
    """Validate the ``requested`` clean snapshots, then write a JSON summary of each and three chart tables.

    A snapshot or bar history is treated as corrupt if its readable row count differs from its manifest. Its checks
    are then replaced by ``*_error`` fields, and all other checks are unaffected. Any other failure fails the job.
    """
    requested = checkpoint(requested)
    symbols = requested.selectExpr("underlying AS symbol").distinct()
    with cached(
        lake.clean_bars.table.salvage(symbols).selectExpr(*BAR_KEY, "close")
    ) as bars:
        chains, histories = run_concurrently(
            lake.spark,
            partial(_check_chains, lake, requested, bars, profile),
            partial(_check_histories, lake, symbols, bars, profile),
        )
        empty_counts = (
            f"CAST(struct(0, map(), map()) AS {SANITY_SUMMARY['options_counts']})"
        )
        chain_checks = [
            "options_counts",
            "parity",
            "moneyness_histogram",
            "missing_mid_heatmap",
            "open_interest",
        ]
        is_unpublished = "n_rows IS NULL AND options_counts IS NULL"
        fields = columns(
            run_ts=literal(run_ts),
            spot_continuity="if(bar_damage IS NULL, spot_continuity, NULL)",
            options_counts=f"if(chain_damage IS NULL, coalesce(options_counts, {empty_counts}), NULL)",
            parity="if(chain_damage IS NULL, parity, NULL)",
            underlying_error=f"coalesce(bar_damage, if(spot_continuity IS NULL, '{NO_BARS_MESSAGE}', NULL))",
            options_error=f"coalesce(chain_damage, if({is_unpublished}, '{NO_SNAPSHOT_MESSAGE}', NULL))",
            spot_error="if(spot IS NULL, bar_damage, NULL)",
            spot_continuity_error="bar_damage",
            **{f"{check}_error": "chain_damage" for check in chain_checks},
        )
        lake.sanity_summary.replace(
            chains.join(histories, "underlying", "left").withColumns(fields), requested
        )


def sanity_report(
    lake: Lake,
    calendar: TradingCalendar,
    run_ts: datetime,
    selection: Selection = ALL_SESSIONS,
    profile: QualityProfile = DEFAULT_PROFILE,
) -> None:
    """Run ``check_snapshots`` for a selection. An unset symbol or date range defaults to the clean zone's coverage."""
    check_snapshots(
        lake,
        selection.requested(lake.clean_options.manifests.read(), calendar),
        run_ts,
        profile,
    )


def write_profile_summaries(
    counts: DataFrame, profiles: Mapping[str, QualityProfile], lake: Lake
) -> None:
    """Write one JSON summary per profile, with its settings and the totals of its per-symbol ``counts``."""
    totals = aliased_columns(
        n_symbols="count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in PROFILE_COUNTS},
    )

    def summarize_profile(name: str) -> DataFrame:
        settings = {
            key: lit(value)
            for key, value in {"profile": name, **asdict(profiles[name])}.items()
        }
        return counts.filter(col("profile") == name).agg(*totals).withColumns(settings)

    lake.profile_summary.upsert(
        reduce(DataFrame.union, map(summarize_profile, profiles)), ["profile"]
    )


def read_sanity_overview(lake: Lake) -> DataFrame:
    """Read the key metrics of every stored sanity summary, excluding the example rows."""
    return lake.sanity_summary.read().selectExpr(
        *SNAPSHOT_KEY,
        "underlying_error",
        "spot_continuity.n_rows AS n_bars",
        "spot_continuity.n_holes",
        "spot_continuity.n_extreme_returns",
        "spot",
        "options_counts.total_rows",
        "bigint(array_size(map_keys(options_counts.by_expiry))) AS n_expiries",
        "nvl2(options_counts, coalesce(options_counts.by_cp['C'], 0L), NULL) AS n_calls",
        "nvl2(options_counts, coalesce(options_counts.by_cp['P'], 0L), NULL) AS n_puts",
        "parity.checked AS parity_checked",
        "parity.reason AS parity_reason",
        "parity.n_flags",
    )


def write_model_scores(scores: DataFrame, model: str, cutoff: date, lake: Lake) -> None:
    """Upsert and log a model's single row of out-of-sample scores."""
    row = checkpoint(
        conform_to_schema(
            scores.withColumns({"model": lit(model), "cutoff": lit(cutoff)}),
            MODEL_SCORES,
        )
    )
    lake.model_scores.upsert(row, ["model", "cutoff"])
    log.info(
        "out of sample: %s",
        {
            name: value
            for name, value in row.first().asDict().items()
            if value is not None
        },
    )
