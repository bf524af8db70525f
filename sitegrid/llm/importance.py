"""Choose documents that read like a target corpus, by importance resampling.

Two generative models over hashed words and word pairs, one of the target and one of the raw
corpus, give every document the ratio of its likelihoods. Adding Gumbel noise to the logarithm
and keeping the largest sums draws documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.sizing import work_folder
from .shingles import mix, shingle_hashes, slices, word_hashes

BUCKETS = 1 << 15


def _gram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and for each the number of its text."""
    words, first = word_hashes(texts)
    pairs, begin = shingle_hashes(words, first, 2)
    grams = np.concatenate([mix(words), pairs]) % np.uint64(buckets)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(first)), np.repeat(np.arange(len(texts)), np.diff(begin))])
    return grams.astype(np.int64), owner


def count_grams(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each hashed word and word pair occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(_gram_buckets(batch["text"], buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets)
    for bucket, n in summed.collect():  # one row for each bucket at most
        total[bucket] = n
    return total


def fit_log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Logarithm of each bucket's probability in the target over that in the raw corpus."""
    return np.log((target + smoothing) / (target + smoothing).sum()) - np.log((raw + smoothing) / (raw + smoothing).sum())


def importance_weights(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text", seed: int = 5) -> DataFrame:
    """``doc_id``, ``log_weight`` (log ratio of a text's likelihoods) and ``draw``.

    The log ratio is the sum over all words and word pairs. ``draw`` adds standard Gumbel noise,
    which depends on the seed, id and text alone.
    A text without words has the weight 0.
    """
    ratios = ratios.astype(np.float64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, owner = _gram_buckets(batch["text"], len(ratios))
            weight = np.bincount(owner, ratios[grams], minlength=batch.num_rows)
            uniform = (mix(batch["noise"].to_numpy().view(np.uint64)) >> np.uint64(11)).astype(np.float64) / 2**53
            gumbel = -np.log(-np.log(np.clip(uniform, 1e-300, 1 - 1e-16)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weight), pa.array(weight + gumbel)], ["doc_id", "log_weight", "draw"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("noise"))
    return rows.mapInArrow(weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, log_weight double, draw double")


def keep_largest(weighed: DataFrame, share: float, bins: int = 4096) -> DataFrame:
    """Add ``selected``: whether ``draw`` is among the largest ``share`` of all rows.

    The smallest draw that is kept is narrowed down by counting rows in ever finer bins, so no
    row is sorted or moved. Rows with the very same draw are all kept or all left.
    """
    work_folder(weighed.sparkSession, "importance")  # ensures a reliable checkpoint folder
    weighed = weighed.checkpoint()
    low, high, total = weighed.agg(F.min("draw"), F.max("draw"), F.count("draw")).first()
    wanted, above = round(share * (total or 0)), 0
    while total and high > low:
        width = (high - low) / bins
        inside = weighed.where(F.col("draw").between(low, high)).select(F.least(F.floor((F.col("draw") - low) / width), F.lit(bins - 1)).alias("bin"))
        counts = pd.Series({r["bin"]: r["count"] for r in inside.groupBy("bin").count().collect()}).sort_index(ascending=False)
        reached = above + counts.cumsum()
        cut = int((reached >= wanted).idxmax())
        above = int(reached[cut] - counts[cut])
        new_low, new_high = low + cut * width, min(high, low + (cut + 1) * width)
        if counts[cut] <= 1 or (new_low, new_high) == (low, high) or width < 1e-12:
            low = new_low
            break
        low, high = new_low, new_high
    return weighed.withColumn("selected", F.col("draw") >= (low if total else 0.0))
