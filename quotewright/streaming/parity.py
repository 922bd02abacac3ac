"""Alerts for call and put quotes that arrive close together in time and violate put-call parity.

Each batch stores its legs and records, per snapshot, the first batch whose legs are pending evaluation. Pending legs
are evaluated as soon as the snapshot's closing price is available, whether in the same batch or days later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.expressions import literal, aliased_columns, over
from quotewright.operators.parity import NEAR_THE_MONEY, PARITY_TOLERANCE, RESIDUAL
from quotewright.operators.quotes import IS_CALL_OR_PUT, attach_spot, candidate_quotes
from quotewright.runtime import (
    broadcast_if_small,
    cached,
    checkpoint,
    shuffle_width,
    repartition_for_parallelism,
)
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import EXPIRY_KEY, QUOTE_KEY, SNAPSHOT_KEY
from quotewright.streaming.runner import Source, resolve_bars, start_merge_query

MAX_MINUTES_APART = 10
# Distinct call prices per strike and time bucket are split into tiles of this size for comparison.
PRICES_PER_TILE = 256

_STRIKE_KEY = [*EXPIRY_KEY, "strike", "atm"]
_MAX_MICROSECONDS_APART = MAX_MINUTES_APART * 60_000_000


def parity_legs(quotes: DataFrame) -> DataFrame:
    """Return the usable calls and puts that have a mid price, including duplicates."""
    usable_quotes = candidate_quotes(quotes).filter(
        f"{IS_CALL_OR_PUT} AND expiry IS NOT NULL AND mid IS NOT NULL"
    )
    return usable_quotes.selectExpr(*QUOTE_KEY, "mid", "received_at", "ingest_seq")


def _with_time_bucket(legs: DataFrame) -> DataFrame:
    return legs.selectExpr(
        "*",
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at) AS time",
        f"time DIV {_MAX_MICROSECONDS_APART} AS slot",
        "ingest_seq AS seq",
        f"pmod(xxhash64(ingest_seq), {shuffle_width(legs.sparkSession)}) AS salt",
    )


def _split_calls_and_puts(df: DataFrame, *columns: str) -> list[DataFrame]:
    """Split ``df`` into calls and puts, prefixing each of ``columns`` with ``call_`` or ``put_``."""
    return [
        df.filter(f"cp = '{cp}'").selectExpr(
            *_STRIKE_KEY, *(f"{column} AS {side}_{column}" for column in columns)
        )
        for cp, side in (("C", "call"), ("P", "put"))
    ]


def build_candidate_price_pairs(legs: DataFrame) -> DataFrame:
    """Pair distinct call and put prices in the same or adjacent time buckets, where either price has a new leg.

    Prices are deduplicated so that each pair is compared once. Each price carries the salts of its quotes.
    """
    price_aggs = aliased_columns(salts="collect_set(salt)", new="max(is_new)")
    prices = (
        _with_time_bucket(legs)
        .groupBy(*_STRIKE_KEY, "cp", "slot", "mid")
        .agg(*price_aggs)
    )
    calls, puts = _split_calls_and_puts(prices, "slot", "mid", "salts", "new")
    bucket_key = [*_STRIKE_KEY, "call_slot"]
    tiled_calls = calls.selectExpr(
        "*",
        f"(row_number() {over(bucket_key, 'call_new, call_mid')} - 1) DIV {PRICES_PER_TILE} AS tile",
    )
    tile_ranges = tiled_calls.groupBy(*bucket_key).agg(
        *aliased_columns(
            last_tile="max(tile)", first_new_tile="min(if(call_new, tile, NULL))"
        )
    )
    replicated_puts = (
        puts.selectExpr(
            "*", "explode(sequence(put_slot - 1, put_slot + 1)) AS call_slot"
        )
        .join(tile_ranges, bucket_key)
        .selectExpr(
            "*", "explode(sequence(if(put_new, 0, first_new_tile), last_tile)) AS tile"
        )
    )
    # With a floating-point join key, Spark would reshuffle and coalesce the small tiles regardless of their join cost.
    join_key = [*EXPIRY_KEY, "strike_text", "call_slot", "tile"]
    strike_text_expr = "string(strike) AS strike_text"
    partitioned_calls = repartition_for_parallelism(
        tiled_calls.selectExpr("*", strike_text_expr), *join_key
    ).hint("merge")
    return partitioned_calls.join(
        replicated_puts.selectExpr("* EXCEPT (strike, atm)", strike_text_expr), join_key
    ).filter("call_new OR put_new")


def find_parity_violations(
    legs: DataFrame, tolerance: float = PARITY_TOLERANCE
) -> DataFrame:
    """Return the pairs of ``legs`` that violate parity at spot ``atm`` and have ``is_new`` set on at least one leg.

    Only violating prices are joined back to their quotes. The joins are salted to spread the duplicates of one price
    across tasks. A heavily duplicated contract whose prices satisfy parity produces no quote pairs.
    """
    calls, puts = _split_calls_and_puts(
        _with_time_bucket(legs), "slot", "mid", "salt", "time", "seq", "is_new"
    )
    return (
        build_candidate_price_pairs(legs)
        .filter(f"abs({RESIDUAL}) > {literal(tolerance)}")
        .selectExpr("*", "explode(call_salts) AS call_salt")
        .join(calls, [*_STRIKE_KEY, "call_slot", "call_mid", "call_salt"])
        .filter("call_is_new OR put_new")
        .selectExpr("*", "explode(put_salts) AS put_salt")
        .join(puts, [*_STRIKE_KEY, "put_slot", "put_mid", "put_salt"])
        .filter(
            f"(call_is_new OR put_is_new) AND abs(call_time - put_time) <= {_MAX_MICROSECONDS_APART}"
        )
        .selectExpr(
            "call_seq",
            "put_seq",
            *EXPIRY_KEY,
            "strike",
            "atm AS spot",
            f"{RESIDUAL} AS residual",
        )
    )


def _write_legs(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    with cached(parity_legs(batch).selectExpr("*", f"{batch_id}L AS batch_id")) as legs:
        lake.parity_legs.replace_partitions(legs)
        snapshots = legs.selectExpr(*SNAPSHOT_KEY).distinct()
        pending_snapshots = lake.parity_progress.read_for_update(snapshots).filter(
            f"coalesce(judged_in = {batch_id}, true)"
        )
        progress_exprs = (
            f"coalesce(first_batch, {batch_id}) AS first_batch",
            f"{batch_id}L AS last_batch",
            "judged_in",
        )
        progress = snapshots.join(pending_snapshots, SNAPSHOT_KEY, "left").selectExpr(
            *SNAPSHOT_KEY, *progress_exprs
        )
        lake.parity_progress.replace(progress, snapshots)


def _write_alerts(batch_id: int, bars: DataFrame, lake: Lake) -> None:
    """Evaluate pending snapshots that now have a closing price and write their alerts.

    Alerts go to partitions that only ``batch_id`` writes, and replaying a batch rewrites all of its alerts.
    """
    lake.parity_progress.finish_interrupted_write()
    pending_snapshots = lake.parity_progress.read().filter(
        f"coalesce(judged_in = {batch_id}, true)"
    )
    ready_snapshots = checkpoint(
        attach_spot(pending_snapshots, bars)
        .filter("spot > 0")
        .withColumnRenamed("spot", "atm")
    )
    n_ready, min_date, max_date = ready_snapshots.selectExpr(
        "count(*)", "min(date)", "max(date)"
    ).first()
    if not n_ready:
        return
    legs = (
        lake.parity_legs.read_partitions_of(ready_snapshots, levels=1)
        .filter(
            f"batch_id <= {batch_id} AND date >= {literal(min_date)} AND date <= {literal(max_date)}"
        )
        .join(broadcast_if_small(ready_snapshots, n_ready), SNAPSHOT_KEY)
        .filter(NEAR_THE_MONEY)
    )
    with cached(
        legs.selectExpr("*", "batch_id >= first_batch AS is_new")
    ) as near_money_legs:
        lake.parity_alerts.replace_partitions(
            find_parity_violations(near_money_legs).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
        )
    lake.parity_progress.upsert(
        ready_snapshots.selectExpr("* EXCEPT (judged_in)", f"{batch_id}L AS judged_in"),
        SNAPSHOT_KEY,
    )


def merge_parity_alerts(
    batch: DataFrame, batch_id: int, bars: DataFrame, lake: Lake
) -> None:
    """Store a batch's legs and write the alerts triggered by those legs or by newly available closing prices."""
    _write_legs(batch, batch_id, lake)
    _write_alerts(batch_id, bars, lake)


def start_parity_alerts(
    quotes: Source, lake: Lake, bars: DataFrame | None = None, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``lake.parity_alerts``. Call and put quotes are matched across batches.

    Closing prices come from ``bars``, or from the lake by default. Quotes that arrive before their closing price are
    evaluated in the first batch after it is available, or when the stream is next started.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_parity_alerts(batch, batch_id, resolve_bars(bars, lake), lake)

    lake.parity_progress.finish_interrupted_write()
    if (
        last_batch_id := lake.parity_progress.read()
        .selectExpr("max(last_batch)")
        .first()[0]
    ) is not None:
        _write_alerts(last_batch_id, resolve_bars(bars, lake), lake)
    return start_merge_query([quotes], lake, "parity_alerts", process_batch, every)
