"""Choose training documents that resemble a target set, by importance resampling.

Two generative models of hashed words and word pairs are counted: one over the target texts, one
over all. A document's weight is the ratio of its chances under the two. Adding Gumbel noise to
the logarithms and keeping the largest k draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.flat import hashed_words, mix
from fareline.operators.joins import bounded_broadcast

_BUCKETS = 1 << 14


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words and word pairs of each text, and the offsets of each text's."""
    for words in hashed_words(texts):
        hashes, offsets = words.hashes, words.offsets
        after = np.append(hashes[1:], np.uint64(0))
        after[offsets[1:][np.diff(offsets) > 0] - 1] = 0        # the last word pairs with the end
        grams = np.stack([hashes, mix(hashes * np.uint64(3) + after)], axis=1)
        yield (grams >> np.uint64(50)).astype(np.int64).reshape(-1), offsets * 2


def _count_grams(documents: DataFrame) -> np.ndarray:
    """Counts by bucket over all texts (row 0) and over those marked ``in_target`` (row 1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _BUCKETS), dtype=np.int64)
        for batch in batches:
            chosen = batch.column("in_target").to_numpy(zero_copy_only=False)
            first = 0
            for grams, offsets in _grams(batch.column("text")):
                total[0] += np.bincount(grams, minlength=_BUCKETS)
                mark = np.repeat(chosen[first:first + len(offsets) - 1], np.diff(offsets))
                total[1] += np.bincount(grams[mark], minlength=_BUCKETS)
                first += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), *map(pa.array, total)],
                                         names=["bucket", "everywhere", "target"])

    rows = (documents.mapInArrow(count, "bucket bigint, everywhere bigint, target bigint")
            .groupBy("bucket").agg(F.sum("everywhere"), F.sum("target")).collect())
    counts = np.zeros((2, _BUCKETS))
    for bucket, everywhere, target in rows:
        counts[:, bucket] = everywhere, target
    return counts


def _log_weight(text: Column, log_ratio: np.ndarray, scale: float) -> Column:
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        weights = [np.zeros(0)]
        for grams, offsets in _grams(texts):
            sums = np.diff(np.append(0, np.cumsum(log_ratio[grams]))[offsets])
            weights.append(scale * sums / np.maximum(np.diff(offsets), 1))
        return pa.array(np.concatenate(weights))
    return weigh(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a double column without sorting it (-inf if there are fewer).

    Each pass counts the values in 4,096 equal steps of the remaining range and goes on inside the
    step that holds the answer, until that step is one value.
    """
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k > total or total == 0:
        return float("-inf")
    while low < high:
        width = (high - low) / 4096
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(4095)) if width else F.lit(0)
        found = (rows.where(F.col(column).between(low, high)).groupBy(step.alias("step"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"),
                      F.max(column).alias("high")).orderBy(F.desc("low")).collect())
        for row in found:
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def resample(documents: DataFrame, target: DataFrame, share: float, seed: int = 0,
             typical_length: float = 100.0) -> DataFrame:
    """Draw ``share`` of the documents so that they resemble those listed in ``target``.

    ``documents`` has doc_id and text; ``target`` lists doc_ids, any number of them. Returns
    a row per document: doc_id, log_weight and sampled. A weight is the mean over the document's
    words and pairs times ``typical_length``, so long documents are not weighed by their length; a
    text without words, or null, has weight 0. Rows that are equal share their noise, and ties at
    the limit are all kept.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    target = target.select("doc_id").where("doc_id is not null").distinct().withColumn(
        "in_target", F.lit(True))
    everywhere, wanted = _count_grams(documents.join(bounded_broadcast(target), "doc_id", "left").select(
        "text", F.coalesce("in_target", F.lit(False)).alias("in_target")))
    log_ratio = (np.log((wanted + 1) / (wanted.sum() + _BUCKETS))
                 - np.log((everywhere + 1) / (everywhere.sum() + _BUCKETS)))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = documents.select(
        "doc_id", _log_weight(F.col("text"), log_ratio, typical_length).alias("log_weight"),
        (-F.log(-F.log(uniform))).alias("noise")).withColumn(
        "key", F.col("log_weight") + F.col("noise")).checkpoint()
    drawn = round(share * weighed.count())
    limit = kth_largest(weighed, "key", drawn) if drawn else float("inf")
    return weighed.select("doc_id", "log_weight", (F.col("key") >= limit).alias("sampled"))
