"""Parse raw vendor option chain responses. Each response holds the calls and puts for one expiry as JSON."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from quotewright.functions.expressions import columns, over
from quotewright.functions.values import (
    mean_ignore_nulls,
    parse_count,
    parse_iso_date,
    parse_number,
)
from quotewright.sources.schemas import SNAPSHOT_KEY, STORED_QUOTE_KEY, to_ddl

# Vendor field name aliases, in order of preference.
IMPLIED_VOL_KEYS = (
    "impliedVolatility",
    "implied_volatility",
    "impliedVol",
    "impliedVols",
)
OPEN_INTEREST_KEYS = ("openInterest", "open_interest")

_UNALIASED_KEYS = ("strike", "bid", "ask", "volume")
_SIDES = {"C": "calls", "P": "puts"}
_RESPONSE_COLUMNS = ["response_id", "underlying", "date", "pulled_at", "expiry"]


def _parse_side(json_col: str, keys: Sequence[str]) -> str:
    # VARIANT accepts values of any type and distinguishes an explicit JSON null from a missing key.
    schema = f"ARRAY<ARRAY<STRUCT<{to_ddl(dict.fromkeys(keys, 'VARIANT'))}>>>"
    # from_json accepts a bare object as an array and ignores trailing content after the first value.
    # Wrapping the input as the first element of a two-element array forces it to be one complete array.
    parsed_expr = f"from_json('[' || coalesce({json_col}, '[]') || ',[]]', '{schema}', map('allowSingleQuotes', 'false'))"
    records_expr = "if(size(parsed) = 2 AND forall(get(parsed, 0), record -> record IS NOT NULL), get(parsed, 0), NULL)"
    return f"transform(array({parsed_expr}), parsed -> {records_expr})[0]"


def _first_present_key(keys: Sequence[str]) -> str:
    cases = (
        f"WHEN exists(records, record -> record.`{key}` IS NOT NULL) THEN {key!r}"
        for key in keys
    )
    return f"CASE {' '.join(cases)} END"


def _text(key: str) -> str:
    return f"try_cast(record.`{key}` AS STRING)"


def _text_for_key(key_col: str, keys: Sequence[str]) -> str:
    return f"CASE {key_col} {' '.join(f'WHEN {key!r} THEN {_text(key)}' for key in keys)} END"


def union_chain_sides(
    responses: DataFrame,
    iv_keys: Sequence[str] = IMPLIED_VOL_KEYS,
    oi_keys: Sequence[str] = OPEN_INTEREST_KEYS,
) -> DataFrame:
    """Return one row per response and side, with its parsed ``records`` and the field aliases that side uses.

    An unparseable expiry or side becomes null and sets ``skip_reason`` for the whole response. A missing side
    has no records.
    """
    keys = [*_UNALIASED_KEYS, *iv_keys, *oi_keys]
    # Parse inside a generator so predicate pushdown cannot duplicate the JSON parsing in downstream filters.
    parsed_sides = ", ".join(
        f"{_parse_side(side, keys)} AS {side}" for side in _SIDES.values()
    )
    side_structs = ", ".join(
        f"struct('{cp}' AS cp, {side} AS records)" for cp, side in _SIDES.items()
    )
    skip_reason = "CASE WHEN expiry IS NULL THEN 'bad_expiry' WHEN calls IS NULL OR puts IS NULL THEN 'bad_json' END"
    return (
        responses.withColumns(
            columns(date="trade_date", expiry=parse_iso_date("expiry"))
        )
        .selectExpr(*_RESPONSE_COLUMNS, f"inline(array(struct({parsed_sides})))")
        .selectExpr(
            *_RESPONSE_COLUMNS, f"{skip_reason} AS skip_reason", *_SIDES.values()
        )
        .selectExpr(*_RESPONSE_COLUMNS, "skip_reason", f"inline(array({side_structs}))")
        .selectExpr(
            "*",
            f"{_first_present_key(iv_keys)} AS iv_key",
            f"{_first_present_key(oi_keys)} AS oi_key",
        )
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report the parse status, record count and field aliases for each side of each distinct response."""
    status_expr = """CASE WHEN expiry IS NULL THEN 'bad_expiry' WHEN records IS NULL THEN 'bad_json'
                     WHEN size(records) = 0 THEN 'empty' ELSE 'ok' END"""
    return (
        union_chain_sides(responses)
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "response_id",
            "cp",
            "underlying",
            "date AS trade_date",
            "status",
            "if(status IN ('empty', 'ok'), bigint(size(records)), NULL) AS n_records",
            "if(status = 'ok', iv_key, NULL) AS iv_key",
            "if(status = 'ok', oi_key, NULL) AS oi_key",
        )
        .distinct()
    )


def normalize_option_chain(
    responses: DataFrame,
    iv_keys: Sequence[str] = IMPLIED_VOL_KEYS,
    oi_keys: Sequence[str] = OPEN_INTEREST_KEYS,
) -> DataFrame:
    """Explode parseable responses into one typed quote per record, using the pull time as ``received_at``.

    Invalid quotes are not filtered out. A side with no quotes produces one row with a null ``position``, so a
    single pass over the JSON serves both ``delivered_quotes`` and ``skipped_responses``.
    """
    metadata_cols = [*_RESPONSE_COLUMNS, "skip_reason", "cp", "position"]
    return (
        union_chain_sides(responses, iv_keys, oi_keys)
        .selectExpr(
            "*",
            "posexplode_outer(if(skip_reason IS NULL, records, NULL)) AS (position, record)",
        )
        .selectExpr(
            *metadata_cols,
            *(f"{_text(name)} AS {name}" for name in _UNALIASED_KEYS),
            f"{_text_for_key('oi_key', oi_keys)} AS open_interest",
            f"{_text_for_key('iv_key', iv_keys)} AS implied_vol",
        )
        .selectExpr(
            *metadata_cols,
            *(
                f"{parse_number(name)} AS {name}"
                for name in ("strike", "bid", "ask", "implied_vol")
            ),
            *(f"{parse_count(name)} AS {name}" for name in ("volume", "open_interest")),
        )
        .selectExpr("*", f"{mean_ignore_nulls('bid', 'ask')} AS mid")
        .withColumnRenamed("pulled_at", "received_at")
    )


def delivered_quotes(normalized_chain: DataFrame) -> DataFrame:
    """Return the quotes in a normalized chain, dropping placeholder rows for empty or skipped sides."""
    return normalized_chain.filter("position IS NOT NULL").drop("skip_reason")


def skipped_responses(normalized_chain: DataFrame) -> DataFrame:
    """Return the distinct responses in a normalized chain that failed to parse, with the ``reason``."""
    skipped = normalized_chain.filter("skip_reason IS NOT NULL")
    return skipped.selectExpr(
        "response_id",
        *SNAPSHOT_KEY,
        "received_at AS pulled_at",
        "skip_reason AS reason",
    ).distinct()


def keep_latest_pull(quotes: DataFrame) -> DataFrame:
    """Keep the quotes from each snapshot's latest non-empty pull and add their arrival order as ``ingest_seq``.

    Within a snapshot, quotes are ordered by response, then calls before puts, then position. Only the distinct
    responses are ranked; the quotes are matched to them with an equi-join.
    """
    latest_responses = (
        quotes.selectExpr(*SNAPSHOT_KEY, "received_at", "response_id")
        .distinct()
        .selectExpr("*", f"rank() {over(SNAPSHOT_KEY, 'received_at DESC')} AS recency")
        .filter("recency = 1")
        .selectExpr(
            "response_id",
            f"row_number() {over(SNAPSHOT_KEY, 'response_id')} AS response_no",
        )
    )
    ingest_seq = "shiftleft(2L * response_no + if(cp = 'P', 1, 0), 31) + position"
    return quotes.join(latest_responses, "response_id").selectExpr(
        *quotes.columns, f"{ingest_seq} AS ingest_seq"
    )


def dedupe_first_seen(
    quotes: DataFrame, partition_cols: Iterable[str] = ()
) -> DataFrame:
    """Deduplicate quotes by snapshot and contract, keeping the first to arrive.

    If the quotes are already partitioned by columns derived from the snapshot key, pass them as ``partition_cols``
    to avoid a shuffle.
    """
    dedupe_key = list(dict.fromkeys([*partition_cols, *STORED_QUOTE_KEY]))
    ranked = quotes.selectExpr(
        "*", f"row_number() {over(dedupe_key, 'ingest_seq')} AS arrival"
    )
    return ranked.filter("arrival = 1").drop("arrival")
