"""Fit many small models in vectorized batches.

Spark collects each model's data, such as a symbol's returns, into one row of arrays. A task then stacks a batch
of rows into a matrix and vectorizes the recursions across models, instead of looping over them in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotewright.functions.expressions import aliased_columns
from quotewright.runtime import register_pickle_by_value, repartition_for_parallelism

register_pickle_by_value(__name__)

MODELS_PER_BATCH = 256
# Maximum values per field in a batch, so long arrays get smaller batches.
VALUES_PER_BATCH = 1 << 18


def collect_arrays_by_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per key with an array per field, sorted by the fields. Rows per key must be bounded."""
    grouped_df = df.groupBy(*keys).agg(
        *aliased_columns(_rows=f"sort_array(collect_list(struct({', '.join(fields)})))")
    )
    return grouped_df.selectExpr(*keys, *(f"_rows.{name} AS {name}" for name in fields))


def map_batches(
    arrays_df: DataFrame, fit: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``fit`` to small batches of array-valued rows, in parallel across all cores.

    Rows are bucketed so that array lengths within a batch differ by less than a factor of two, which limits padding.
    """
    array_col = next(
        name for name, dtype in arrays_df.dtypes if dtype.startswith("array")
    )

    def fit_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for length_bits, bucket in pdf.groupby(
                pdf[array_col].map(lambda values: len(values).bit_length())
            ):
                batch_size = max(
                    1, min(MODELS_PER_BATCH, VALUES_PER_BATCH >> length_bits)
                )
                for start in range(0, len(bucket), batch_size):
                    yield fit(
                        bucket.iloc[start : start + batch_size].reset_index(drop=True)
                    )

    return repartition_for_parallelism(arrays_df).mapInPandas(fit_partition, schema)


def to_padded_matrix(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Stack the arrays as the columns of a matrix, padded with NaN."""
    arrays = list(arrays)
    matrix = np.full((max(map(len, arrays)), len(arrays)), np.nan)
    for column, values in enumerate(arrays):
        matrix[: len(values), column] = values
    return matrix


def minimize_in_box(
    loss: Callable[[np.ndarray], np.ndarray], grid: Sequence[int], steps: int
) -> np.ndarray:
    """Minimise each model's loss over the unit box by pattern search, returning points as ``(dimension, model)``.

    ``loss`` maps trial points ``(dimension, trial, model)`` to values ``(trial, model)``. Each model starts at
    its best ``grid`` point, moves to its best neighbour, and halves its step size when no neighbour improves.
    """
    grid_points = np.array(list(product(*(np.linspace(0, 1, size) for size in grid)))).T
    offsets = np.array(list(product((0, -1, 1), repeat=len(grid)))).T / (
        np.array(grid)[:, None] - 1
    )
    points = grid_points[:, loss(grid_points[:, :, None]).argmin(axis=0)]
    model_idx = np.arange(points.shape[1])
    step_size = np.full(len(model_idx), 0.5)
    for _ in range(steps):
        trials = np.clip(points[:, None, :] + offsets[:, :, None] * step_size, 0, 1)
        best_idx = loss(trials).argmin(axis=0)
        points = trials[:, best_idx, model_idx]
        step_size[best_idx == 0] /= 2
    return points
