"""Clean option snapshots: drop unusable quotes, deduplicate by contract, add moneyness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    columns,
    aliased_columns,
    over,
)
from quotewright.functions.joins import null_safe_join
from quotewright.functions.values import (
    conform_to_schema,
    mean_ignore_nulls,
    require_columns,
    strip,
)
from quotewright.operators.census import SnapshotStats
from quotewright.runtime import broadcast_if_small, checkpoint
from quotewright.sources.schemas import (
    EXPIRY_KEY,
    QUOTE_ALIASES,
    QUOTE_KEY,
    RAW_OPTIONS,
    SNAPSHOT_KEY,
)

# Rejection reasons and their predicates, in order of precedence. A quote can match several rules.
DROP_RULES = {
    "bid_le_zero": "coalesce(bid, 0) <= 0",
    "ask_le_zero": "coalesce(ask, 0) <= 0",
    "bid_gt_ask": "bid > ask",
    "zero_vol_oi": "volume = 0 AND open_interest = 0",
    "unknown_liquidity": """(volume IS NULL OR open_interest IS NULL)
                            AND coalesce(volume, 0) = 0 AND coalesce(open_interest, 0) = 0""",
}
IS_TWO_SIDED = "(bid > 0 AND ask >= bid)"
IS_USABLE = f"({IS_TWO_SIDED} AND (volume <> 0 OR open_interest <> 0))"
IS_LATE = "(date(received_at) > date)"
IS_CALL_OR_PUT = "cp IN ('C', 'P')"
CLEAN_CP = f"if({IS_CALL_OR_PUT}, cp, upper({strip('cp')}))"
# Mark price of a clean quote, computed from bid and ask because the stored mid may be missing or stale.
MARK = "((bid + ask) / 2)"

_DEDUPE_KEY = (*EXPIRY_KEY, "strike", "cp")
_DEDUPE_ORDER = "open_interest DESC, ingest_seq"
_MONEYNESS = "try_divide(strike, spot) AS moneyness"
_DEFAULTS = {"mid": mean_ignore_nulls("bid", "ask"), "cp": "''"}
# Redundant with the cleaning rules, but applied to the raw columns so predicate pushdown can skip Parquet pages.
_SCAN_FILTERS = {"bid": "bid > 0", "ask": "ask > 0", "strike": "strike IS NOT NULL"}


def conform_quotes(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform quotes to the raw schema, replacing NaN and infinite values with null.

    Vendor column aliases are used, and ``mid`` is derived, only when the standard column is missing.
    """
    require_columns(quotes, SNAPSHOT_KEY, "quotes")
    input_cols = set(quotes.columns)
    renames = {
        alias: name
        for alias, name in QUOTE_ALIASES.items()
        if alias in input_cols and name not in input_cols
    }
    conformed = conform_to_schema(
        quotes.withColumnsRenamed(renames) if renames else quotes, RAW_OPTIONS, keep
    )
    defaults = {name: sql for name, sql in _DEFAULTS.items() if name not in input_cols}
    return conformed.withColumns(columns(**defaults)) if defaults else conformed


def _usable_predicate(keep_unknown_liquidity: bool) -> str:
    return (
        f"({IS_TWO_SIDED} AND NOT (volume <=> 0 AND open_interest <=> 0))"
        if keep_unknown_liquidity
        else IS_USABLE
    )


def filter_bad_quotes(
    quotes: DataFrame, keep_unknown_liquidity: bool = False
) -> DataFrame:
    """Keep quotes with a positive bid, an ask at or above the bid, and nonzero volume or open interest."""
    return quotes.filter(_usable_predicate(keep_unknown_liquidity))


def normalize_contract_keys(quotes: DataFrame) -> DataFrame:
    """Drop null strikes, upper-case and strip ``cp``, and fill null open interest with 0."""
    return quotes.filter("strike IS NOT NULL").withColumns(
        columns(cp=CLEAN_CP, open_interest="coalesce(open_interest, 0L)")
    )


def dedupe_max_open_interest(quotes: DataFrame) -> DataFrame:
    """Keep the quote with the highest open interest per snapshot and contract, breaking ties by earliest arrival.

    If a shuffle is needed, Spark also applies the rank limit before it, so a heavily duplicated contract
    shuffles only one row per task.
    """
    ranked = quotes.selectExpr(
        "*", f"row_number() {over(_DEDUPE_KEY, _DEDUPE_ORDER)} AS standing"
    )
    return ranked.filter("standing = 1").drop("standing")


def union_spot_rows(candidates: DataFrame, bars: DataFrame) -> DataFrame:
    """Append one null-strike row per clean bar, so its close is shuffled with the quotes as ``spot``."""
    spot_rows = bars.selectExpr("symbol AS underlying", "date", "close AS spot")
    return candidates.unionByName(spot_rows, allowMissingColumns=True)


def dedupe_and_derive_fields(
    df: DataFrame, partition_cols: Sequence[str] = tuple(SNAPSHOT_KEY)
) -> DataFrame:
    """Apply ``dedupe_max_open_interest`` and ``derive_option_fields`` in one pass over ``union_spot_rows`` output.

    Sorting by contract puts each snapshot's spot row first and each duplicate after the quote that is kept. If
    ``partition_cols`` starts with the target zone's partition columns, Spark skips the extra sort on write.
    """
    window_spec = partition_cols, f"expiry, cp, strike, {_DEDUPE_ORDER}"
    is_duplicate = " AND ".join(
        f"{name} <=> lag({name}) {over(*window_spec)}"
        for name in ("strike", "cp", "expiry")
    )
    return (
        df.withColumns(
            columns(
                spot=f"first(spot) {over(*window_spec, CUMULATIVE_FRAME)}",
                is_repeat=is_duplicate,
            )
        )
        .filter("strike IS NOT NULL AND NOT is_repeat")
        .selectExpr("* EXCEPT (is_repeat)", _MONEYNESS)
    )


def candidate_quotes(raw: DataFrame, keep_unknown_liquidity: bool = False) -> DataFrame:
    """Conform, filter and normalize raw quotes, without deduplicating them."""
    pushdown_filters = [
        _SCAN_FILTERS[name]
        for name, dtype in raw.dtypes
        if name in _SCAN_FILTERS and dtype == "double"
    ]
    quotes = conform_quotes(raw.filter(" AND ".join(pushdown_filters) or "true"))
    return normalize_contract_keys(filter_bad_quotes(quotes, keep_unknown_liquidity))


def clean_quotes(
    raw: DataFrame,
    census: SnapshotStats | None = None,
    keep_unknown_liquidity: bool = False,
) -> DataFrame:
    """Return one usable quote per contract and snapshot.

    Filtering runs before deduplication, so an unusable duplicate never displaces a usable quote. Passing
    ``census``, the snapshot statistics of ``raw``, saves shuffles here and downstream without changing the result.
    """
    candidates = candidate_quotes(raw, keep_unknown_liquidity)
    return dedupe_max_open_interest(
        census.colocate(candidates) if census else candidates
    )


def attach_spot(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``spot``, the underlying's clean close on the exact snapshot date, or null if there is none."""
    return quotes.join(
        bars.selectExpr("symbol AS underlying", "date", "close AS spot"),
        SNAPSHOT_KEY,
        "left",
    )


def derive_option_fields(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``spot`` and ``moneyness`` (strike / spot, or null if the spot is missing or zero)."""
    return attach_spot(quotes, bars).selectExpr("*", _MONEYNESS)


def quote_drop_report(
    quotes: DataFrame, keep_unknown_liquidity: bool = False
) -> DataFrame:
    """Count each snapshot's raw rows, matches per drop rule, rows ``kept`` and contracts ``after`` deduplication.

    Rule counts are aggregated map-side. Only the keys of usable quotes are shuffled.
    """
    count_exprs = {
        "initial": "count(*)",
        **{
            f"by_{rule}": f"count_if({predicate})"
            for rule, predicate in DROP_RULES.items()
        },
        "kept": f"count_if({_usable_predicate(keep_unknown_liquidity)})",
    }
    contract_keys = normalize_contract_keys(
        filter_bad_quotes(quotes, keep_unknown_liquidity)
    ).selectExpr(*QUOTE_KEY)
    deduped_counts = (
        contract_keys.distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(*aliased_columns(after="count(*)"))
    )
    return (
        quotes.groupBy(*SNAPSHOT_KEY)
        .agg(*aliased_columns(**count_exprs))
        .join(deduped_counts, SNAPSHOT_KEY, "left")
        .fillna(0, ["after"])
    )


def cleaning_summary(
    quotes: DataFrame,
    requested_snapshots: DataFrame,
    keep_unknown_liquidity: bool = False,
) -> DataFrame:
    """Return the drop report for each requested snapshot.

    Snapshots without raw rows have status ``empty_raw``, zero ``rows_out`` and null for the other counts.
    """
    return requested_snapshots.join(
        quote_drop_report(quotes, keep_unknown_liquidity), SNAPSHOT_KEY, "left"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "if(initial IS NULL, 'empty_raw', 'ok') AS status",
        "initial",
        *(f"by_{rule}" for rule in DROP_RULES),
        "kept",
        "kept AS before",
        "after",
        "kept - after AS deduped",
        "coalesce(after, 0L) AS rows_out",
    )


def _with_winner_seq(candidates: DataFrame, census: SnapshotStats | None) -> DataFrame:
    """Add ``winner_seq``, the ``ingest_seq`` kept for each contract. Rows without duplicates may be omitted."""
    if census and not census.is_skewed:
        winner_seq = (
            f"first(ingest_seq) {over(_DEDUPE_KEY, _DEDUPE_ORDER, CUMULATIVE_FRAME)}"
        )
        return census.colocate(candidates).selectExpr(
            "*", f"{winner_seq} AS winner_seq"
        )
    # One contract may be a hot key. Spark can split an aggregation and a join across tasks, but not a window.
    duplicate_keys = (
        candidates.groupBy(*QUOTE_KEY)
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                winner_seq="min(struct(~open_interest, ingest_seq)).ingest_seq",
            )
        )
        .filter("n_rows > 1")
    )
    return null_safe_join(
        candidates, broadcast_if_small(checkpoint(duplicate_keys)), QUOTE_KEY, "inner"
    )


def rejected_quotes(
    raw: DataFrame,
    census: SnapshotStats | None = None,
    keep_unknown_liquidity: bool = False,
) -> DataFrame:
    """Return the original rows that cleaning drops, with the first ``reason`` and, for duplicates, ``winner_seq``."""
    skipped_rule = "unknown_liquidity" if keep_unknown_liquidity else None
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{rule}'"
        for rule, predicate in DROP_RULES.items()
        if rule != skipped_rule
    )
    quotes = conform_quotes(raw.selectExpr("*", "struct(*) AS raw"), keep=["raw"])
    labeled_quotes = quotes.selectExpr(
        "raw.*",
        f"CASE {when_clauses} WHEN strike IS NULL THEN 'null_strike' END AS reason",
    )
    duplicates = (
        _with_winner_seq(
            normalize_contract_keys(filter_bad_quotes(quotes, keep_unknown_liquidity)),
            census,
        )
        .filter("ingest_seq <> winner_seq")
        .selectExpr("raw.*", "'duplicate' AS reason", "winner_seq")
    )
    return labeled_quotes.filter("reason IS NOT NULL").unionByName(
        duplicates, allowMissingColumns=True
    )


def quote_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the clean ``incoming`` quotes to upsert into ``stored``, with the old values that they replace."""
    old_values = stored.selectExpr(
        *QUOTE_KEY,
        *(
            f"{name} AS old_{name}"
            for name in ("bid", "ask", "open_interest", "ingest_seq")
        ),
    )
    upsert_condition = """old_bid IS NULL OR open_interest > old_open_interest
              OR (open_interest = old_open_interest AND ingest_seq < old_ingest_seq)"""
    return (
        null_safe_join(incoming, old_values, QUOTE_KEY, "left")
        .filter(upsert_condition)
        .selectExpr("*", "if(old_bid IS NULL, 'inserted', 'updated') AS change")
    )


def unquoted_contracts(quotes: DataFrame) -> DataFrame:
    """Return the contracts that appear in a snapshot without any usable quote."""
    usable_counts = (
        normalize_contract_keys(quotes)
        .groupBy(*QUOTE_KEY)
        .agg(*aliased_columns(n_usable=f"count_if({IS_USABLE})"))
    )
    return usable_counts.filter("n_usable = 0").drop("n_usable")
