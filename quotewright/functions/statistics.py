"""Rolling sums, exponential moving averages, correlation and least squares using built-in windows and aggregates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from quotewright.functions.expressions import CUMULATIVE_FRAME, literal, over
from quotewright.functions.values import clip_at_zero

SESSIONS_PER_YEAR = 252
# A variance below this fraction of the uncentred squares it was computed from is floating-point noise.
NOISE_FLOOR = 1e-13
# Regressors are treated as collinear if the determinant of their correlation matrix is below this threshold.
SINGULAR_DETERMINANT = 1e-11


def annualized_volatility(daily_variance: str) -> str:
    """Return SQL that converts a daily variance to an annualized volatility."""
    return f"sqrt({SESSIONS_PER_YEAR} * ({daily_variance}))"


def correlation(x: str, y: str) -> str:
    """Return a SQL aggregate for Pearson correlation that is null for a constant input, where ``corr`` would raise."""
    return f"""if(min({x}) < max({x}) AND min({y}) < max({y}),
                  try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y}))), NULL)"""


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    window_sizes: Sequence[int],
) -> DataFrame:
    """Add the cumulative sum ``<term>_total`` and the rolling sum ``<term>_<n>`` over the last ``n`` rows by date.

    Spark recomputes a sliding window frame for every row. Subtracting two cumulative sums costs the same
    for any window size, and gives exactly 0 over a run of zeros. Null terms count as 0.
    """
    cumulative_window = over(keys, "date", CUMULATIVE_FRAME)
    date_window = over(keys, "date")
    cumulative_sums = [
        f"sum(coalesce({term}, 0)) {cumulative_window} AS {name}_total"
        for name, term in terms.items()
    ]
    rolling_sums = [
        f"{name}_total - lag({name}_total, {n}, 0) {date_window} AS {name}_{n}"
        for name in terms
        for n in window_sizes
    ]
    return df.selectExpr("*", *cumulative_sums).selectExpr("*", *rolling_sums)


def with_trailing_comoments(
    df: DataFrame, keys: Sequence[str], x: str, y: str, window_size: int
) -> DataFrame:
    """Compute rolling co-moments of ``(x, y)`` over the last ``window_size`` rows, ignoring pairs with a null.

    Adds ``n_pairs``, ``mean_x``, ``mean_y`` and the centred sums ``sxx``, ``syy`` and ``sxy``. The sum of
    squares of a constant variable is exactly 0.
    """
    both_not_null = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    terms = {
        "_n": "1",
        "_x": x,
        "_y": y,
        "_xx": f"{x} * {x}",
        "_yy": f"{y} * {y}",
        "_xy": f"{x} * {y}",
    }
    sums_df = with_trailing_sums(
        df,
        keys,
        {name: f"if({both_not_null}, {term}, 0)" for name, term in terms.items()},
        [window_size],
    )

    def centred_sum(a: str, b: str) -> str:
        return f"(_{a}{b}_{window_size} - try_divide(_{a}_{window_size} * _{b}_{window_size}, _n_{window_size}))"

    return sums_df.selectExpr(
        *df.columns,
        f"_n_{window_size} AS n_pairs",
        *(
            f"try_divide(_{a}_{window_size}, _n_{window_size}) AS mean_{a}"
            for a in "xy"
        ),
        *(
            f"if({centred_sum(a, a)} > {NOISE_FLOOR} * _{a}{a}_total, {centred_sum(a, a)}, 0D) AS s{a}{a}"
            for a in "xy"
        ),
        f"{centred_sum('x', 'y')} AS sxy",
    )


def with_exponential_mean(
    df: DataFrame, keys: Sequence[str], value: str, decay: float, output_col: str
) -> DataFrame:
    """Add the EWMA ``decay * mean + (1 - decay) * value``, initialized with each key's first value.

    Dividing each term by its power of ``decay`` turns the recursion into a cumulative sum. To avoid overflowing
    a double, the sum restarts in a new block whenever the power reaches 1e-250 and carries over the previous
    block's final mean; older values have a weight below 1e-250.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(1, int(-250 / math.log10(decay)))
    decay_factor = f"pow({literal(decay)}, _row % {block_size} + 1)"
    scaled_term = f"if(_row = 0, 1D, {literal(1 - decay)}) * ({value}) / _fade"
    preceding_window = over(
        keys, "_block, date", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prev_block_mean = f"last(if(_row % {block_size} = {block_size - 1}, _own, NULL), true) {preceding_window}"
    return (
        df.selectExpr("*", f"row_number() {over(keys, 'date')} - 1 AS _row")
        .selectExpr("*", f"_row DIV {block_size} AS _block", f"{decay_factor} AS _fade")
        .selectExpr(
            "*",
            f"_fade * sum({scaled_term}) {over([*keys, '_block'], 'date', CUMULATIVE_FRAME)} AS _own",
        )
        .selectExpr(
            *df.columns,
            f"_own + _fade * coalesce({prev_block_mean}, 0D) AS {output_col}",
        )
    )


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    minors = (
        [[*row[:i], *row[i + 1 :]] for row in matrix[1:]] for i in range(len(matrix))
    )
    terms = (
        f"{'-' if i % 2 else '+'} {matrix[0][i]} * {_determinant(minor)}"
        for i, minor in enumerate(minors)
    )
    return f"({' '.join(terms)})"


class LeastSquares:
    """Per-group ordinary least squares regression with an intercept and a small number of regressors.

    Each group is reduced to its means and covariances, which allow partial aggregation before the shuffle, and
    the normal equations are solved in closed form on the resulting row.
    """

    def __init__(self, target: str, regressors: Sequence[str]):
        self.target = target
        self.regressors = list(regressors)
        self._variables = [*regressors, target]
        self._pairs = list(combinations_with_replacement(self._variables, 2))

    def _cov(self, a: str, b: str) -> str:
        return f"cov_{a}_{b}" if (a, b) in self._pairs else f"cov_{b}_{a}"

    def moments(self) -> dict[str, str]:
        """Return the aggregate expressions required by ``solve``."""
        means = {f"mean_{a}": f"avg({a})" for a in self._variables}
        return {
            "n": "count(*)",
            **means,
            **{self._cov(a, b): f"covar_pop({a}, {b})" for a, b in self._pairs},
        }

    def sums(self) -> dict[str, str]:
        """Return additive aggregates that can be summed across groups and passed to ``moments_from_sums``."""
        linear_sums = {f"sum_{a}": f"sum({a})" for a in self._variables}
        return {
            "n": "count(*)",
            **linear_sums,
            **{f"sum_{a}_{b}": f"sum({a} * {b})" for a, b in self._pairs},
        }

    def moments_from_sums(self, df: DataFrame) -> DataFrame:
        """Derive the ``moments`` columns from the ``sums`` columns of ``df``."""
        return df.selectExpr(
            "*",
            *(f"sum_{a} / n AS mean_{a}" for a in self._variables),
            *(
                f"(sum_{a}_{b} - sum_{a} * sum_{b} / n) / n AS {self._cov(a, b)}"
                for a, b in self._pairs
            ),
        )

    def solve(self, df: DataFrame) -> DataFrame:
        """Add ``intercept``, ``beta_<regressor>``, ``residual_variance``, ``r_squared`` and ``is_unique``."""
        xs, y = self.regressors, self.target

        def determinant(replaced_col: str | None = None) -> str:
            return _determinant(
                [[self._cov(a, y if b == replaced_col else b) for b in xs] for a in xs]
            )

        def has_variance(a: str) -> str:
            return f"{self._cov(a, a)} > {NOISE_FLOOR} * mean_{a} * mean_{a}"

        is_full_rank = f"{determinant()} > {SINGULAR_DETERMINANT} * {' * '.join(self._cov(a, a) for a in xs)}"
        explained_variance = " + ".join(f"beta_{a} * {self._cov(a, y)}" for a in xs)
        return df.selectExpr(
            "*",
            f"{' AND '.join(map(has_variance, xs))} AND {is_full_rank} AS is_unique",
            *(f"try_divide({determinant(a)}, {determinant()}) AS beta_{a}" for a in xs),
        ).selectExpr(
            "*",
            f"mean_{y} - {' - '.join(f'beta_{a} * mean_{a}' for a in xs)} AS intercept",
            f"{clip_at_zero(f'{self._cov(y, y)} - ({explained_variance})')} AS residual_variance",
            f"if({has_variance(y)}, try_divide({explained_variance}, {self._cov(y, y)}), NULL) AS r_squared",
        )
