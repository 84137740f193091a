"""Bounded samples of labelled texts, and small linear models fitted on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


Model = TypeVar("Model")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a model on a bounded sample within one task, so that only the model reaches the driver.

    The rows are sorted first: the model does not depend on the order in which they arrive.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield pa.record_batch([pa.array([pickle.dumps(fit(pa.Table.from_batches(rows)))])], ["model"])

    found = (sample.repartition(1).sortWithinPartitions(*sample.columns)
             .mapInArrow(train, "model binary").collect())
    return pickle.loads(found[0].model) if found else fit(sample.limit(0).toArrow())


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if fewer), chosen by a hash of the whole row.

    The choice is the same on every run. Rows without a label take no part.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().withColumn("share", F.least(
        F.lit(1.0), per_label / F.col("count"))).drop("count")
    chance = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(counts), label).where(chance < F.col("share")).drop("share")


def is_held_out(key: Column) -> Column:
    """True for about a fifth of the rows, by the CRC-32 of the key as text."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def fit_linear_svm(features: np.ndarray, positive: np.ndarray, penalty: float = 1e-4,
                   steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine, the last one being the bias.

    Minimises the squared hinge loss by accelerated gradient descent; both classes weigh alike.
    """
    sign = np.where(positive, 1.0, -1.0).astype(features.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    share = share.astype(features.dtype)
    sizes = np.einsum("ij,ij->i", features, features) + 1       # the 1 belongs to the bias
    rate = 1 / (2 * (share * sizes).sum() + penalty)
    weights = ahead = np.zeros(features.shape[1] + 1, features.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (features @ ahead[:-1] + ahead[-1]))
        pull = share * sign * slack
        gradient = penalty * ahead - 2 * np.append(pull @ features, pull.sum())
        new = ahead - rate * gradient
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights
