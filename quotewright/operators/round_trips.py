"""Match closing trades to opening trades using FIFO lot matching.

Under FIFO, the n-th contract a book buys is always paired with the n-th contract it sells, and the earlier trade opens
the position. Matching therefore reduces to overlapping two cumulative sums and does not need a queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import CUMULATIVE_FRAME, over
from quotewright.functions.values import finite_or_null
from quotewright.operators.books import (
    POSITION_KEY,
    POSITION_SHARES,
    has_split_between,
    with_split_days,
)


def trade_round_trips(trades: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row per matched opening and closing trade, plus one row with no closing trade per open lot.

    Fees are prorated by contract count. ``pnl`` is null when ``spans_split`` is true, because the strike has changed.
    """
    amount_exprs = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in ("price", "fee")
    )
    trade_struct = f"struct(traded_at, trade_id, strategy, quantity, {amount_exprs})"
    descending_spec = POSITION_KEY, "reach DESC, is_buy"

    def matching_trade_expr(side_condition: str) -> str:
        return f"last(if({side_condition}, trade, NULL), true) {over(*descending_spec, CUMULATIVE_FRAME)}"

    round_trips = (
        trades.filter("quantity <> 0")
        .selectExpr(*POSITION_KEY, "quantity > 0 AS is_buy", f"{trade_struct} AS trade")
        .distinct()
        .selectExpr(
            "*",
            f"sum(abs(trade.quantity)) {over([*POSITION_KEY, 'is_buy'], 'trade', CUMULATIVE_FRAME)} AS reach",
        )
        .selectExpr(
            *POSITION_KEY,
            f"reach - lead(reach, 1, 0) {over(*descending_spec)} AS n_contracts",
            f"{matching_trade_expr('is_buy')} AS buy",
            f"{matching_trade_expr('NOT is_buy')} AS sale",
        )
        .filter("n_contracts > 0")
        .selectExpr("*", "least(buy, sale) AS opener")
        .selectExpr(
            "*", "if(buy IS NULL OR sale IS NULL, NULL, greatest(buy, sale)) AS closer"
        )
        .selectExpr(
            "*", "if(opener.quantity > 0, n_contracts, -n_contracts) AS quantity"
        )
        .selectExpr(
            "*", "date(opener.traded_at) AS opened", "date(closer.traded_at) AS closed"
        )
    )
    fees_expr = " + ".join(
        f"coalesce({leg}.fee * abs(quantity / {leg}.quantity), 0)"
        for leg in ("opener", "closer")
    )
    return with_split_days(round_trips, splits).selectExpr(
        "opener.trade_id AS open_trade_id",
        "closer.trade_id AS close_trade_id",
        "book_id",
        "opener.strategy",
        "quantity",
        "datediff(closed, opened) AS days_held",
        f"nvl2(closed, {has_split_between('opened', 'closed')}, NULL) AS spans_split",
        f"{fees_expr} AS fees",
        f"if(spans_split, NULL, {POSITION_SHARES} * (closer.price - opener.price) - fees) AS pnl",
    )
