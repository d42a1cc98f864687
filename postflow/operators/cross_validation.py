"""Cross-validated least squares from one pass over the rows.

Each fold contributes the matrix of products of its columns. The model of a
fold follows from the sum of all the other folds' matrices, and its error from
the fold's own, so the rows are read once for any number of folds and feature
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = "fold int, place int, total double, low double, high double"


def _fold_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per fold, the upper triangle of the matrix of products; its first row also has each column's range."""
    found = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        folds = batch["fold"].to_numpy(zero_copy_only=False)
        for fold in np.unique(folds):
            rows = values[folds == fold]
            products, low, high = found.get(fold, (0.0, np.inf, -np.inf))
            found[fold] = products + rows.T @ rows, np.minimum(low, rows.min(axis=0)), np.maximum(high, rows.max(axis=0))
    for fold, (products, low, high) in found.items():
        upper = products[np.triu_indices(len(products))]
        rest = np.full(len(upper) - len(low), np.nan)
        columns = [np.full(len(upper), fold, np.int32), np.arange(len(upper), dtype=np.int32), upper, np.append(low, rest), np.append(high, rest)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fold", "place", "total", "low", "high"])


def fold_products(rows: DataFrame, width: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per fold, products, minima and maxima of the ``width`` numbers in ``values``, of which the first must be 1.

    Only folds x width^2 numbers reach the driver, whatever the number of rows.
    """
    summed = rows.select("fold", "values").mapInArrow(_fold_sums, _SUMS).groupBy("fold", "place").agg(F.sum("total"), F.min("low"), F.max("high"))
    upper = np.triu_indices(width)
    found: dict[int, tuple] = {}
    for fold, place, total, low, high in summed.collect():
        products, lows, highs = found.setdefault(fold, (np.zeros((width, width)), np.zeros(width), np.zeros(width)))
        i, j = upper[0][place], upper[1][place]
        products[i, j] = products[j, i] = total
        if place < width:
            lows[place], highs[place] = low, high
    return found


def held_out_error(folds: dict[int, tuple], fold: int, features: int) -> tuple[float | None, int, int]:
    """RMSE on ``fold`` of least squares on the first ``features`` columns fitted on the other folds, and both row counts.

    Column 0 is the intercept and the last one the label. Features that are
    constant in the other folds are ignored. Without other rows there is no model, and no error.
    """
    own = folds[fold][0]
    others = [f for name, f in folds.items() if name != fold]
    if not others:
        return None, 0, int(own[0, 0])
    products = sum(f[0] for f in others)
    varies = np.min([f[1] for f in others], axis=0) < np.max([f[2] for f in others], axis=0)
    used = [c for c in range(1, features + 1) if varies[c]]
    rows, label = products[0, 0], len(products) - 1
    means = products[0] / rows
    spread = products - rows * np.outer(means, means)
    scale = np.sqrt(np.diag(spread)[used])
    slopes = np.linalg.lstsq(spread[np.ix_(used, used)] / np.outer(scale, scale), spread[used, label] / scale, rcond=1e-12)[0] / scale
    residual = np.zeros(len(products))
    residual[used], residual[label], residual[0] = -slopes, 1.0, means[used] @ slopes - means[label]
    return float(np.sqrt(max(residual @ own @ residual, 0.0) / own[0, 0])), int(rows), int(own[0, 0])
