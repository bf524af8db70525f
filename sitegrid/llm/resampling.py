"""Draw the documents that read most like a target collection.

Every run of words falls into one of a fixed number of buckets. A bucket that is more frequent in
the target than in the documents adds to a document's weight, a rarer one takes from it. Random
noise that depends only on the document's id turns the highest scores into a weighted draw without
replacement.

Texts are read a batch at a time: they are joined with a separator that no word holds, one pass of
a regular expression finds all words, and the places where texts start tell which runs lie
within one text.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.sizing import work_folder
from .ranking import number_all
from .shingles import slices

BUCKETS = 10_000
LEAST_WORDS = 20
_SEPARATOR = b"\x00"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SLICE_BYTES = 1 << 20


def _runs_by_word(text: bytes, longest: int) -> Iterator[tuple[int, ...]]:
    """For each word its start and the checksums of the runs of 1 to ``longest`` words that end with it.

    Runs are joined by one space. Those that would begin before the first word have the checksum 0.
    """
    ending = deque([0] * longest, maxlen=longest)
    for word in _WORD.finditer(text):
        letters = word[0]
        spaced = b" " + letters
        checksums = [crc32(letters), *(crc32(spaced, ending[k]) for k in range(longest - 1))]
        ending = checksums
        yield word.start(), *checksums


def word_runs(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of 1 to ``longest`` words, and the words of each text.

    A to Z are lower-cased; a word is a run of 0 to 9, a to z and all characters beyond ASCII.
    """
    parts = [part or b"" for part in texts.cast(pa.large_binary()).to_pylist()]
    joined = _SEPARATOR.join(parts).lower()  # of bytes, this changes A to Z only
    starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
    found = np.fromiter(chain.from_iterable(_runs_by_word(joined, longest)), np.int64).reshape(-1, longest + 1)
    of_text = np.searchsorted(starts, found[:, 0], side="right") - 1
    n_words = np.bincount(of_text, minlength=len(parts))
    whole = [np.arange(len(found)) >= k for k in range(longest)]
    for k in range(1, longest):
        whole[k][k:] = of_text[k:] == of_text[: len(of_text) - k]
    where = np.concatenate([of_text[fits] for fits in whole])
    return where, np.concatenate([found[fits, k + 1] % buckets for k, fits in enumerate(whole)]), n_words


def count_buckets(docs: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", _SLICE_BYTES):
            total += np.bincount(word_runs(batch.column("text"), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row for each bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(target: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """What a run of words in each bucket adds to a weight: 1000 times a smoothed log ratio, rounded down."""
    size = len(target)
    of_target, of_all = float(target.sum() + size), float(documents.sum() + size)
    ratio = (target + 1.0) * of_all / ((documents + 1.0) * of_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.float64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the seed and the id (NULL as an empty one)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; texts without words weigh 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            of_text, bucket, n_words = word_runs(batch.column("text"), longest, len(gains))
            n_runs = np.bincount(of_text, minlength=batch.num_rows)
            weight = np.bincount(of_text, gains[bucket], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_runs), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` first.

    Returns one row for each row of ``docs``: ``doc_id, n_words, n_features, weight, score`` and
    ``rank``, which is 1 for the highest score and NULL for documents that were not drawn. Equal scores
    go by id. NULL texts are empty. An empty target or table is fine: smoothing keeps every ratio
    finite. Other columns are not read; ``drawn_documents`` brings them back.
    """
    gains = bucket_gains(count_buckets(target, text_col, longest, buckets), count_buckets(docs, text_col, longest, buckets))
    work_folder(docs.sparkSession, "resampling")  # ensures a reliable checkpoint folder
    weighed = weigh_documents(docs, gains, id_col, text_col, longest)
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    fits = F.col("n_words") >= least_words
    most = scored.where(fits).count() * percent // 100
    ranked = number_all(scored, [(~fits).asc(), F.col("score").desc(), F.col("doc_id").asc()], "rank")
    return ranked.withColumn("rank", F.when(fits & (F.col("rank") <= most), F.col("rank")))


def drawn_documents(docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that were drawn, with all their columns."""
    drawn = ranked.where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn_id"))
    return docs.join(drawn, docs[id_col] == F.col("_drawn_id"), "left_semi")
