"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each permutation gives two signature values, the smallest and the largest hash of the
document's shingles, so a signature needs half as many hash evaluations. Values are banded;
documents that agree in a band meet in that band's bucket. Short texts also meet in the buckets
of their first shingles by hash, one of which any two similar sets share. The members of a bucket
are then compared exactly, block against block, inside tasks: no pair is ever written as a row,
and no bucket is cut short however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.components import connected_components
from ..plans.sizing import work_folder
from .blocks import deal_blocks
from .shingles import SHINGLE_WORDS, mix, shingle_hashes, slices, word_hashes

BANDS = 24  # with four values a band, a pair at 0.75 is missed with a chance of 1 in 5,000 to 9,000
BAND_VALUES = 4
FEW_SHINGLES = 16  # smallest and largest hash of so small a set depend on each other, so it is not left to chance
BLOCK_SETS = 200  # documents of one bucket that are compared at a time
BLOCK_SHINGLES = 2_000_000


def _signer(bands: int, band_values: int, size: int, percent: int):
    """An Arrow batch function: adds each text's shingle set, its identity and its band keys."""
    rng = np.random.default_rng(7)
    permutations = -(-bands * band_values // 2)
    factors = rng.integers(1, 2**63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, permutations, dtype=np.uint64)
    weights = rng.integers(1, 2**63, band_values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, begin = shingle_hashes(*word_hashes(batch.column("text")), size)
            full = np.flatnonzero(np.diff(begin))
            values = np.empty((2 * permutations, len(full)), np.uint64)
            for a in range(0, len(full), 64):  # a few texts at a time stay in the processor's cache
                some = full[a : a + 64]
                own = hashes[begin[some[0]] : begin[some[-1] + 1]]
                starts = begin[some] - begin[some[0]]
                for k in range(permutations):
                    permuted = own * factors[k] + shifts[k]
                    values[2 * k, a : a + 64] = np.minimum.reduceat(permuted, starts)
                    values[2 * k + 1, a : a + 64] = np.maximum.reduceat(permuted, starts)
            banded = values[: bands * band_values].reshape(bands, band_values, -1)
            keys = mix((mix(banded) * weights[None, :, None]).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)[:, None]).view(np.int64)
            counts, ids, sets, found = [0] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows
            for column, row in enumerate(full):
                own = np.unique(hashes[begin[row] : begin[row + 1]])
                counts[row] = len(own)
                ids[row] = own.sum(dtype=np.uint64).tobytes() + mix(own).sum(dtype=np.uint64).tobytes()
                sets[row] = own.astype(np.uint32).tobytes()
                found[row] = keys[:, column]
                if percent * len(own) <= 100 * FEW_SHINGLES:  # the larger set of a pair included
                    least = -(-percent * len(own) // 100)  # shingles shared with any similar set
                    found[row] = np.concatenate([found[row], mix(own[: len(own) - least + 1] + np.uint64(bands)).view(np.int64)])
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(sets, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                [*names, "n_shingles", "set_id", "shingles", "bands"],
            )

    return sign


def linked_sets(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its cluster under exact Jaccard similarity of ``percent``."""
    n = len(sets)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = count > 1
    column = np.cumsum(shared) - 1
    held = shared[value]
    column, owner = column[value[held]], owner[held]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((n, min(4096, int(shared.sum()) - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        smaller = np.where(linked, label[None, :], n).min(1)
        smaller = smaller[smaller]
        if (smaller == label).all():
            return label
        label = smaller


def _linker(percent: int):
    def link(block: pa.Table) -> pa.Table:
        ids, first = np.unique(np.array(block["set_id"].to_pylist(), dtype=object), return_index=True)
        sets = [np.frombuffer(x, np.uint32) for x in block["shingles"].take(pa.array(first)).to_pylist()]
        label = linked_sets(block["n_shingles"].to_numpy()[first], sets, percent)
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[moved], pa.binary()), "b": pa.array(ids[label[moved]], pa.binary())})

    return link


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 75,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent``.

    Returns one row for each input row: ``doc_id``, ``text_hash`` (``xxhash64`` of the text),
    ``n_shingles``, ``component_id`` (the smallest id that can be reached over links, its own
    included) and ``kept`` (whether it is that document).

    A text without words has no shingles and is linked with nothing, NULL and empty texts
    included. Equal texts are always linked. Rows without an id are linked like others but
    never name a component; they are kept only if no document with an id is in reach. Other
    columns are ignored.
    """
    work_folder(docs.sparkSession, "minhash")  # ensures a reliable checkpoint folder
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = rows.mapInArrow(
        _signer(bands, band_values, shingle_words, percent),
        f"doc_id {id_type}, text_hash bigint, n_shingles bigint, set_id binary, shingles binary, bands array<bigint>",
    ).checkpoint()

    # Documents with the same shingle set stand for each other from here on.
    banded = signed.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("set_id").alias("bucket"), F.max("set_id").alias("last")).where("bucket < last")
    members = banded.join(buckets, "band").select("bucket", "set_id").distinct()
    sizes = signed.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"))
    members = members.join(sizes.select("set_id", "n_shingles"), "set_id").checkpoint()

    dealt = deal_blocks(members, "bucket", "set_id", BLOCK_SETS, F.col("n_shingles"), BLOCK_SHINGLES).select("set_id", "cell").distinct()
    links = dealt.join(sizes, "set_id").groupBy("cell").applyInArrow(_linker(percent), "a binary, b binary")
    clusters = connected_components(links, "a", "b")

    by_set = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    placed = by_set.join(clusters.withColumnRenamed("vertex", "set_id"), "set_id", "left").where("copies > 1 or component is not null")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    named = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    reach = placed.join(named, "component").select("set_id", "component_id")
    return signed.select("doc_id", "text_hash", "n_shingles", "set_id").join(reach, "set_id", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns, whatever these are called.

    Rows that repeat both id and text count as one document.
    """
    row_key = lambda id_value, text_hash: F.xxhash64(id_value, text_hash)
    kept = near_duplicates(docs, id_col, text_col, **options).where("kept")
    kept = kept.select(row_key(F.col("doc_id"), F.col("text_hash")).alias("key"), "text_hash").distinct()
    hashed = docs.select(F.struct(*docs.columns).alias("row"), row_key(F.col(id_col), F.xxhash64(text_col)).alias("key"), F.xxhash64(text_col).alias("text_hash"))
    # Both steps use the same two keys, so texts are shuffled once.
    keys = ["key", "text_hash"]
    return hashed.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
