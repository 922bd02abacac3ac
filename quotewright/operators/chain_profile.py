"""Profile clean snapshots: contract counts, open interest and the source tables for the coverage charts.

Contracts are aggregated before any ranking within a snapshot, so no task has to sort an entire snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import columns, literal, aliased_columns, over
from quotewright.sources.schemas import CONTRACT_KEY, EXPIRY_KEY, SNAPSHOT_KEY

N_MONEYNESS_BINS = 60
N_HEATMAP_EXPIRIES = 8
N_STRIKE_BUCKETS = 30


def option_counts(quotes: DataFrame) -> DataFrame:
    """Count each snapshot's contracts in ``total``, by ``expiry`` (ranked by descending count) and by ``cp``."""
    scope = "CASE WHEN grouping(expiry) = 0 THEN 'expiry' WHEN grouping(cp) = 0 THEN 'cp' ELSE 'total' END"
    rank = f"row_number() {over([*SNAPSHOT_KEY, 'scope'], 'n_rows DESC, expiry')}"
    return (
        quotes.groupBy(*EXPIRY_KEY, "cp")
        .agg(*aliased_columns(n_rows="count(*)"))
        .groupingSets(
            [SNAPSHOT_KEY, EXPIRY_KEY, [*SNAPSHOT_KEY, "cp"]], *EXPIRY_KEY, "cp"
        )
        .agg(*aliased_columns(scope=scope, n_rows="sum(n_rows)"))
        .filter("scope = 'total' OR expiry IS NOT NULL OR cp IS NOT NULL")
        .selectExpr(
            *SNAPSHOT_KEY,
            "scope",
            "expiry",
            "cp",
            "n_rows",
            f"if(scope = 'expiry', {rank}, NULL) AS expiry_rank",
        )
    )


def counts_summary(quotes: DataFrame) -> DataFrame:
    """Collapse ``option_counts`` to one row per snapshot, with map columns for counts by expiry and option type."""

    def build_count_map(key: str) -> str:
        entries = f"collect_list(if(scope = '{key}', struct(expiry_rank, string({key}) AS name, n_rows), NULL))"
        return f"map_from_entries(transform(sort_array({entries}), entry -> struct(entry.name, entry.n_rows)))"

    summary_aggs = aliased_columns(
        total_rows="max(n_rows)",
        by_expiry=build_count_map("expiry"),
        by_cp=build_count_map("cp"),
    )
    return option_counts(quotes).groupBy(*SNAPSHOT_KEY).agg(*summary_aggs)


def open_interest_by_expiry(quotes: DataFrame) -> DataFrame:
    """Sum open interest per snapshot and expiry, numbering the expiries in date order."""
    return (
        quotes.filter("expiry IS NOT NULL")
        .groupBy(*EXPIRY_KEY)
        .agg(*aliased_columns(open_interest="sum(open_interest)"))
        .selectExpr(
            *EXPIRY_KEY,
            f"row_number() {over(SNAPSHOT_KEY, 'expiry')} AS expiry_no",
            "open_interest",
        )
    )


def moneyness_histogram(
    options: DataFrame, n_bins: int = N_MONEYNESS_BINS
) -> DataFrame:
    """Count each snapshot's contracts in equal-width bins from its min to max moneyness, including empty bins.

    The last bin includes the maximum. A snapshot with a single distinct value uses a range of that value +/- 0.5.
    """
    value_counts = (
        options.filter("moneyness IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "moneyness")
        .agg(*aliased_columns(n="count(*)"))
    )
    bin_index = (
        f"least({n_bins - 1}, floor(try_divide(moneyness - lo, hi - lo) * {n_bins}))"
    )
    snapshot_aggs = aliased_columns(
        lo="min(if(lo = hi, lo - 0.5, lo))",
        hi="min(if(lo = hi, hi + 0.5, hi))",
        counts="map_from_entries(collect_list(struct(bin, n)))",
    )
    return (
        value_counts.selectExpr(
            "*",
            f"min(moneyness) {over(SNAPSHOT_KEY)} AS lo",
            f"max(moneyness) {over(SNAPSHOT_KEY)} AS hi",
        )
        .selectExpr("*", f"int(if(lo = hi, {n_bins // 2}, {bin_index})) AS bin")
        .groupBy(*SNAPSHOT_KEY, "bin")
        .agg(*aliased_columns(lo="min(lo)", hi="min(hi)", n="sum(n)"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*snapshot_aggs)
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin")
        .selectExpr(
            *SNAPSHOT_KEY,
            "bin",
            f"lo + (hi - lo) * bin / {n_bins} AS bin_low",
            f"lo + (hi - lo) * (bin + 1) / {n_bins} AS bin_high",
            "coalesce(counts[bin], 0L) AS n_contracts",
        )
    )


def strike_buckets(quotes: DataFrame, n_buckets: int = N_STRIKE_BUCKETS) -> DataFrame:
    """Add ``bucket``, the right-closed quantile bin of a contract's strike rank, and its expiry's row count."""
    rank = f"row_number() {over(EXPIRY_KEY, 'strike, cp NULLS LAST')}"
    bucket = f"({n_buckets}L * (rank - 1) + expiry_rows - 2) DIV greatest(expiry_rows - 1, 1)"
    return (
        quotes.filter("expiry IS NOT NULL")
        .selectExpr(
            "*", f"{rank} AS rank", f"count(*) {over(EXPIRY_KEY)} AS expiry_rows"
        )
        .selectExpr("*", f"int(greatest(1, {bucket})) AS bucket")
        .drop("rank")
    )


def top_expiries(summary: DataFrame, n_expiries: int = N_HEATMAP_EXPIRIES) -> DataFrame:
    """Rank each snapshot's expiries by ``expiry_rows`` and keep the top ``n_expiries``, breaking ties by earliest."""
    ranked = summary.selectExpr(
        "*",
        f"dense_rank() {over(SNAPSHOT_KEY, 'expiry_rows DESC, expiry')} AS expiry_rank",
    )
    return ranked.filter(f"expiry_rank <= {n_expiries}")


def missing_mid_heatmap(
    quotes: DataFrame,
    n_expiries: int = N_HEATMAP_EXPIRIES,
    n_buckets: int = N_STRIKE_BUCKETS,
) -> DataFrame:
    """Compute the fraction of null mids in each non-empty strike bucket of a snapshot's largest expiries."""
    cells = (
        strike_buckets(quotes, n_buckets)
        .groupBy(*EXPIRY_KEY, "expiry_rows", "bucket")
        .agg(
            *aliased_columns(
                n_contracts="count(*)", missing_share="count_if(mid IS NULL) / count(*)"
            )
        )
    )
    return top_expiries(cells, n_expiries).selectExpr(
        *EXPIRY_KEY, "bucket", "expiry_rank", "n_contracts", "missing_share"
    )


def open_interest_changes(quotes: DataFrame) -> DataFrame:
    """Compute the contracts and open interest added or removed since the previous snapshot, per snapshot and expiry.

    A contract counts towards ``n_held`` if it was last seen in the previous snapshot. The previous snapshot date and
    the added and removed counts are derived from per-expiry aggregates, so only those are sorted within an underlying.
    """
    date_window = over(CONTRACT_KEY, "date")
    expiry_totals = (
        quotes.selectExpr(
            *EXPIRY_KEY,
            f"lag(date) {date_window} AS last_seen",
            f"open_interest - lag(open_interest) {date_window} AS change",
        )
        .groupBy(*EXPIRY_KEY, "last_seen")
        .agg(
            *aliased_columns(
                n="count(*)",
                added="sum(greatest(change, 0))",
                removed="sum(greatest(-change, 0))",
            )
        )
    )
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    adjacent_dates = columns(
        earlier=f"max(date) {over(['underlying'], 'unix_date(date)', preceding_frame)}",
        later=f"min(date) {over(['underlying'], 'unix_date(date) DESC', preceding_frame)}",
    )
    comparisons = """array(struct(date, earlier AS prev_date, true AS is_later, last_seen <=> earlier AS is_held),
                           struct(later AS date, date AS prev_date, false AS is_later, false AS is_held))"""
    change_aggs = aliased_columns(
        n_new="sum(if(is_later AND NOT is_held, n, 0))",
        n_gone="sum(CASE WHEN is_held THEN -n WHEN is_later THEN 0 ELSE n END)",
        n_held="sum(if(is_held, n, 0))",
        oi_added="sum(if(is_held, added, 0))",
        oi_removed="sum(if(is_held, removed, 0))",
    )
    return (
        expiry_totals.withColumns(adjacent_dates)
        .selectExpr(
            "underlying", "expiry", "n", "added", "removed", f"inline({comparisons})"
        )
        .filter("date IS NOT NULL AND prev_date IS NOT NULL")
        .groupBy(*EXPIRY_KEY, "prev_date")
        .agg(*change_aggs)
    )


def snapshot_completeness(
    quotes: DataFrame,
    requested_snapshots: DataFrame,
    lookback: int = 10,
    min_share: float = 0.5,
) -> DataFrame:
    """Classify each requested snapshot as ``missing``, ``thin`` or ``ok``.

    A snapshot is thin if its contract count is below ``min_share`` of the median over the previous ``lookback``
    requested snapshots, ignoring empty ones. This detects option chains fetched outside market hours.
    """
    lookback_window = over(
        ["underlying"], "date", f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    )
    status = f"""CASE WHEN n_contracts = 0 THEN 'missing'
                      WHEN n_contracts < {literal(min_share)} * usual_contracts THEN 'thin' ELSE 'ok' END"""
    return (
        requested_snapshots.join(
            quotes.groupBy(*SNAPSHOT_KEY).agg(*aliased_columns(n="count(*)")),
            SNAPSHOT_KEY,
            "left",
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "coalesce(n, 0L) AS n_contracts",
            f"percentile(n, 0.5) {lookback_window} AS usual_contracts",
        )
        .selectExpr("*", f"{status} AS status")
    )
