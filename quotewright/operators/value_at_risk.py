"""Historical-simulation value at risk (VaR) for option books, repricing positions under past daily returns.

Consecutive days share almost all of their scenarios, so the work is partitioned into *tiles*. Each tile holds a book's
positions for a block of days, plus one return series per underlying. A task reprices a tile and keeps only each day's
largest losses, which avoids shuffling a row per position and scenario. A book too large for one tile is
hash-partitioned by contract, and the partial losses are summed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.functions.black_scholes import TAIL_DENOMINATOR, TAIL_NUMERATOR
from quotewright.functions.expressions import aliased_columns
from quotewright.functions.joins import join_daily_series
from quotewright.operators.books import POSITION_SHARES
from quotewright.runtime import checkpoint, register_pickle_by_value, shuffle_width
from quotewright.sources.schemas import CONTRACT_KEY, QUOTE_KEY

register_pickle_by_value(__name__)

N_SCENARIOS = 252
# Reciprocal of the tail probability: 1 in 100 scenarios gives a 99% confidence level.
TAIL_ONE_IN = 100
DAYS_PER_TILE = 32
POSITIONS_PER_TILE = 50_000

_BOOK_DAY_KEY = ["book_id", "date"]
_MEAN_TAIL_LOSS = "aggregate(tail, 0D, (sum, loss) -> sum + loss) / size(tail)"
_SUM_PARTIAL_LOSSES = """aggregate(slice(parts, 2, size(parts)), parts[0],
                             (total, part) -> zip_with(total, part, (a, b) -> a + b))"""
_POSITION_STRUCT = f"""struct(unix_date(date) AS day, day_no, {POSITION_SHARES} AS shares, if(cp = 'C', 1D, -1D) AS sign, spot,
                       strike * exp(-rate * years) AS discounted, implied_vol * sqrt(years) AS deviation, base_price)"""
_POSITIONS_PER_TASK = 200_000
_TILE_BATCH_SIZE = 64
# Small enough that a batch's prices across all scenarios fit in the CPU cache.
_POSITION_BATCH_SIZE = 64


def _evaluate_polynomial(coefficients: tuple[float, ...], x: np.ndarray) -> np.ndarray:
    result = np.full_like(x, coefficients[0])
    for coefficient in coefficients[1:]:
        result *= x
        result += coefficient
    return result


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    abs_x = np.abs(x)
    tail_prob = (
        np.exp(x * x * -0.5)
        * _evaluate_polynomial(TAIL_NUMERATOR, abs_x)
        / _evaluate_polynomial(TAIL_DENOMINATOR, abs_x)
    )
    return np.abs((x > 0) - tail_prob)


def _scenario_losses(
    log_returns, shares, sign, spot, discounted, deviation, base_price
) -> np.ndarray:
    """Return a loss matrix with one row per position and one column per scenario."""
    d1 = sign * ((np.log(spot / discounted) + log_returns) / deviation + deviation / 2)
    signed_price = spot * np.exp(log_returns) * _normal_cdf(
        d1
    ) - discounted * _normal_cdf(d1 - sign * deviation)
    return shares * (base_price - sign * signed_price)


def _reprice_tiles(
    tiles: pa.RecordBatch, n_scenarios: int, tail_one_in: int
) -> pa.RecordBatch:
    """Compute ``losses`` per tile and day: only the tail for a whole book, or all in scenario order for a partial one."""
    holdings = tiles["holdings"].flatten()
    return_series = holdings.field("log_returns")
    positions = holdings.field("positions")
    holding_idx = positions.value_parent_indices().to_numpy()
    tile_idx = tiles["holdings"].value_parent_indices().to_numpy()[holding_idx]
    flat_positions = positions.flatten()
    pricing_inputs = {
        field.name: flat_positions.field(field.name).to_numpy()
        for field in flat_positions.type
    }
    epoch_day = pricing_inputs.pop("day")
    day_no = pricing_inputs.pop("day_no")
    _, first_idx, group_idx = np.unique(
        (tile_idx << 32) + epoch_day, return_index=True, return_inverse=True
    )

    windows = np.lib.stride_tricks.sliding_window_view(
        return_series.values.to_numpy(), n_scenarios
    )
    window_idx = return_series.offsets.to_numpy()[holding_idx] + day_no % DAYS_PER_TILE
    total_losses = np.zeros((len(first_idx), n_scenarios))
    sort_order = np.argsort(group_idx, kind="stable")
    for batch in np.split(
        sort_order, range(_POSITION_BATCH_SIZE, len(sort_order), _POSITION_BATCH_SIZE)
    ):
        losses = _scenario_losses(
            windows[window_idx[batch]],
            **{name: values[batch, None] for name, values in pricing_inputs.items()},
        )
        groups, group_starts = np.unique(group_idx[batch], return_index=True)
        total_losses[groups] += np.add.reduceat(losses, group_starts)

    lags = np.arange(n_scenarios)[::-1]
    n_available = np.minimum(day_no[first_idx], n_scenarios)
    is_whole_book = tiles["n_parts"].to_numpy()[tile_idx[first_idx]] == 1
    total_losses[lags >= n_available[:, None]] = -np.inf
    total_losses[is_whole_book] = np.sort(total_losses[is_whole_book])
    n_losses = np.where(is_whole_book, -(-n_available // tail_one_in), n_available)
    offsets = np.cumulative_sum(n_losses, dtype=np.int32, include_initial=True)
    loss_lists = pa.ListArray.from_arrays(
        offsets, total_losses[lags < n_losses[:, None]]
    )
    dates = pa.array(epoch_day[first_idx]).cast(pa.date32())
    return pa.record_batch(
        {
            "book_id": tiles["book_id"].take(tile_idx[first_idx]),
            "date": dates,
            "losses": loss_lists,
        }
    )


def _build_tiles(
    priced_positions: DataFrame, scenario_returns: DataFrame, n_scenarios: int
) -> DataFrame:
    """Build one row per tile, with each underlying's ``positions`` and required ``log_returns`` in ``holdings``."""
    priced_positions = priced_positions.selectExpr(
        "*", f"int(day_no DIV {DAYS_PER_TILE}) * {DAYS_PER_TILE} AS block"
    )
    return_series = (
        priced_positions.selectExpr("underlying", "block")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(block - {n_scenarios - 1}, block + {DAYS_PER_TILE - 1})) AS scenario",
        )
        .join(scenario_returns.hint("merge"), ["underlying", "scenario"], "left")
        .groupBy("underlying", "block")
        .agg(
            *aliased_columns(
                log_returns="sort_array(collect_list(struct(scenario, coalesce(log_return, 0D) AS move))).move"
            )
        )
    )
    block_counts = checkpoint(
        priced_positions.groupBy("book_id", "block").agg(*aliased_columns(n="count(*)"))
    )
    n_positions = block_counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    tile_key = ["book_id", "block", "n_parts", "part"]
    return (
        priced_positions.join(
            block_counts.selectExpr("*", f"ceil(n / {POSITIONS_PER_TILE}) AS n_parts"),
            ["book_id", "block"],
        )
        .selectExpr("*", f"pmod(xxhash64({', '.join(CONTRACT_KEY)}), n_parts) AS part")
        .groupBy(*tile_key, "underlying")
        .agg(*aliased_columns(positions=f"collect_list({_POSITION_STRUCT})"))
        .join(return_series.hint("merge"), ["underlying", "block"])
        .repartition(
            max(
                shuffle_width(priced_positions.sparkSession),
                n_positions // _POSITIONS_PER_TASK,
            ),
            *tile_key,
        )
        .groupBy(*tile_key)
        .agg(*aliased_columns(holdings="collect_list(struct(positions, log_returns))"))
    )


def historical_var(
    positions: DataFrame,
    greeks: DataFrame,
    returns: DataFrame,
    n_scenarios: int = N_SCENARIOS,
    tail_one_in: int = TAIL_ONE_IN,
) -> DataFrame:
    """Compute each book's daily ``value_at_risk`` (smallest tail loss) and ``expected_shortfall`` (mean tail loss).

    Scenarios are the latest ``n_scenarios`` dates with a return for any symbol. Each shocks every spot price by its
    symbol's return on that date, or by zero if the return is missing. Positions without Greeks are counted in
    ``n_unpriced``; if no position is priced, both metrics are null.
    """
    # An unpartitioned window is acceptable here because there is only one row per session.
    day_no_expr = "row_number() OVER (ORDER BY date) AS day_no"
    date_index = checkpoint(
        returns.selectExpr("date").distinct().selectExpr("date", day_no_expr)
    )
    position_cols = ["book_id", "quantity", "years", "rate", "implied_vol"]
    enriched_positions = positions.join(greeks, QUOTE_KEY, "left").selectExpr(
        *QUOTE_KEY, *position_cols, "spot", "model_price AS base_price"
    )
    enriched_positions = checkpoint(
        join_daily_series(enriched_positions, date_index).fillna(0, ["day_no"])
    )
    priced_positions = enriched_positions.filter(
        "base_price IS NOT NULL AND quantity IS NOT NULL AND day_no > 0"
    )
    scenario_returns = returns.join(date_index, "date").selectExpr(
        "symbol AS underlying", "day_no AS scenario", "log_return"
    )

    def reprice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILE_BATCH_SIZE):
                yield _reprice_tiles(
                    batch[start : start + _TILE_BATCH_SIZE], n_scenarios, tail_one_in
                )

    losses = (
        _build_tiles(priced_positions, scenario_returns, n_scenarios)
        .mapInArrow(
            reprice_batches,
            f"book_id {dict(positions.dtypes)['book_id']}, date date, losses array<double>",
        )
        .groupBy(*_BOOK_DAY_KEY)
        .agg(*aliased_columns(parts="collect_list(losses)"))
    )
    tail_expr = f"slice(sort_array({_SUM_PARTIAL_LOSSES}, false), 1, int(ceil(n_scenarios / {tail_one_in})))"
    count_aggs = aliased_columns(
        n_positions="count(*)",
        n_unpriced="count_if(base_price IS NULL)",
        n_scenarios=f"least(max(day_no), {n_scenarios}L)",
    )
    return (
        enriched_positions.groupBy(*_BOOK_DAY_KEY)
        .agg(*count_aggs)
        .join(losses, _BOOK_DAY_KEY, "left")
        .selectExpr("* EXCEPT (parts)", f"{tail_expr} AS tail")
        .selectExpr(
            "* EXCEPT (tail)",
            "array_min(tail) AS value_at_risk",
            f"greatest({_MEAN_TAIL_LOSS}, array_min(tail)) AS expected_shortfall",
        )
    )
