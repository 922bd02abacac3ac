"""Streaming views of the quote feed: the latest quote per contract and hourly data quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.expressions import aliased_columns
from quotewright.operators.quotes import (
    DROP_RULES,
    IS_CALL_OR_PUT,
    IS_LATE,
    IS_USABLE,
    candidate_quotes,
    conform_quotes,
)
from quotewright.runtime import cached
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import CONTRACT_KEY
from quotewright.streaming.runner import Source, start_merge_query

_HOUR_KEY = ["underlying", "received_day", "received_hour"]
_HOURLY_COUNTS = {
    "n_rows": "count(*)",
    "n_no_price": f"count_if({DROP_RULES['bid_le_zero']} OR {DROP_RULES['ask_le_zero']})",
    "n_crossed": f"count_if({DROP_RULES['bid_gt_ask']})",
    "n_usable": f"count_if({IS_USABLE})",
    "n_late": f"count_if({IS_LATE})",
}


def _latest_per_contract(quotes: DataFrame) -> DataFrame:
    quote_struct = "struct(date, bid, ask, open_interest, implied_vol, ingest_seq)"
    aggs = aliased_columns(
        quote=f"max_by({quote_struct}, struct(date, open_interest, ~ingest_seq))",
        first_date="min(first_date)",
    )
    return (
        quotes.groupBy(*CONTRACT_KEY)
        .agg(*aggs)
        .selectExpr(*CONTRACT_KEY, "first_date", "quote.*")
    )


def merge_latest_quotes(batch: DataFrame, lake: Lake) -> None:
    """Upsert the clean quote with the latest date per contract. Expiries absent from the batch are not rewritten."""
    table = lake.latest_quotes
    usable_quotes = candidate_quotes(batch).filter(
        f"expiry IS NOT NULL AND {IS_CALL_OR_PUT}"
    )
    with cached(
        _latest_per_contract(usable_quotes.selectExpr("*", "date AS first_date"))
    ) as updates:
        contract_keys = updates.selectExpr(*CONTRACT_KEY)
        table.replace(
            _latest_per_contract(
                updates.unionByName(table.read_for_update(contract_keys))
            ),
            contract_keys,
        )


def merge_quote_quality(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    """Add a batch to the hourly quality counts. Each row stores its last batch ID, so replays are idempotent."""
    table = lake.quote_quality
    quotes = conform_quotes(batch).selectExpr(
        "*", "date(received_at) AS received_day", "hour(received_at) AS received_hour"
    )
    with cached(
        quotes.groupBy(*_HOUR_KEY).agg(*aliased_columns(**_HOURLY_COUNTS))
    ) as batch_counts:
        stored_counts = table.read_for_update(
            batch_counts.selectExpr(*_HOUR_KEY)
        ).selectExpr(*_HOUR_KEY, "struct(*) AS stored")
        totals = (
            batch_counts.join(stored_counts, _HOUR_KEY, "left")
            .filter(f"stored IS NULL OR stored.batch_id < {batch_id}")
            .selectExpr(
                *_HOUR_KEY,
                *(
                    f"{name} + coalesce(stored.{name}, 0) AS {name}"
                    for name in _HOURLY_COUNTS
                ),
            )
            .selectExpr(
                "*", "2 * n_usable < n_rows AS alert", f"{batch_id}L AS batch_id"
            )
        )
        table.upsert(totals, _HOUR_KEY)


def start_latest_quotes(
    quotes: Source, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``lake.latest_quotes``."""
    return start_merge_query(
        [quotes],
        lake,
        "latest_quotes",
        lambda batch, _: merge_latest_quotes(batch, lake),
        every,
    )


def start_quote_quality(
    quotes: Source, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``lake.quote_quality``, flagging hours where under half the rows are usable."""
    return start_merge_query(
        [quotes],
        lake,
        "quote_quality",
        lambda batch, batch_id: merge_quote_quality(batch, batch_id, lake),
        every,
    )
