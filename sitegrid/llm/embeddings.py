"""Near-duplicate embeddings by randomly rotated binary codes with correction factors.

A vector's code is the signs of its randomly rotated components; how well the code keeps the
vector's direction is stored beside it as a correction factor. Code and factor give an
unbiased estimate of a pair's cosine with a confidence bound. Vectors that agree in a group of
code bits meet in a bucket; what the bound can't rule out there is brought together. Only pairs
within the bound are then computed exactly, in double precision inside tasks, block against block.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.components import connected_components
from ..plans.sizing import work_folder
from .blocks import deal_blocks

CODE_BITS = 512  # at least; short vectors are rotated several times, since the bound narrows with the bits
BLOCK = 256
_PAIRS = 1 << 14  # pairs of vectors compared at a time
MISSED = 1e-4  # chance of missing a pair at the threshold
BOUND = 4.0  # width of the confidence bound in standard errors


@functools.lru_cache(maxsize=16)
def _rotations(dim: int, count: int, seed: int) -> np.ndarray:
    """``count`` random rotations side by side, ``dim`` by ``dim * count``."""
    rng = np.random.default_rng([seed, dim])
    return np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(count)])


def _encoder(bits: int, tables: int):
    """An Arrow batch function: each vector's bucket keys, rounded components, code and factor."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, np.float64) for v in batch["vector"].to_pylist()]
            keys, short, codes, factors = [], [], [], []
            for v in vectors:
                dim = len(v)
                turns = -(-CODE_BITS // dim)
                sides = _rotations(dim, -(-bits * tables // dim), 2)
                v = v / np.linalg.norm(v)
                x = v @ _rotations(dim, turns, 1)
                signs = np.packbits((v @ sides)[: bits * tables].reshape(tables, bits) > 0, axis=1)
                keys.append([f"{dim}.{t}.".encode() + s.tobytes() for t, s in enumerate(signs)])
                short.append(np.round(v * 127 / np.abs(v).max()).astype(np.int8).tobytes())
                codes.append(np.packbits(x > 0).tobytes())
                factors.append(float(np.abs(x).sum() / math.sqrt(dim) / turns))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array(keys, pa.list_(pa.binary())), pa.array(short, pa.binary()), pa.array(codes, pa.binary()), pa.array(factors, pa.float64())],
                ["node", "keys", "short", "code", "factor"],
            )

    return encode


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that can be reached."""
    n = len(linked)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        smaller = np.where(linked, label[None, :], n).min(1)
        smaller = smaller[smaller]
        if (smaller == label).all():
            return label
        label = smaller


def _by_length(block: pa.Table, column: str) -> Iterator[np.ndarray]:
    lengths = np.array([len(x) for x in block[column].to_pylist()])
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def _within_bound(part: pa.Table, threshold: float) -> np.ndarray:
    """Which pairs of vectors may have a cosine of ``threshold``, by their codes and factors alone."""
    factor = part["factor"].to_numpy()
    x = np.frombuffer(b"".join(part["short"].to_pylist()), np.int8).reshape(len(factor), -1).astype(np.float32)
    dim, turns = x.shape[1], -(-CODE_BITS // x.shape[1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    bits = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint8).reshape(len(factor), -1)
    signs = np.unpackbits(bits, axis=1, count=dim * turns).astype(np.float32) * 2 - 1
    one_way = signs @ (x @ _rotations(dim, turns, 1).astype(np.float32)).T / (math.sqrt(dim) * turns * factor[:, None])
    error = BOUND * np.sqrt((1 - factor**2).clip(0) / factor**2 / max(dim - 1, 1) / turns) + 0.02  # and rounding
    return (one_way + error[:, None] >= threshold) & (one_way.T + error[None, :] >= threshold)


def exact_links(x: np.ndarray, wanted: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the ``wanted`` pairs of rows have a cosine of ``threshold``; no other cosine is computed."""
    linked = np.zeros(wanted.shape, bool)
    one, other = np.nonzero(np.triu(wanted, 1))
    for k in range(0, len(one), _PAIRS):
        a, b = one[k : k + _PAIRS], other[k : k + _PAIRS]
        linked[a, b] = linked[b, a] = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
    return linked


def _estimator(threshold: float):
    """Join what the estimate can't rule out: each vector with the first one of its cluster."""

    def estimate(block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.unique(block["node"].to_numpy(), return_index=True)[1]))
        a, b = [], []
        for rows in _by_length(block, "short"):
            part = block.take(pa.array(rows))
            node = part["node"].to_numpy()
            first = _first_linked(_within_bound(part, threshold))
            moved = np.flatnonzero(first != np.arange(len(rows)))
            a.append(node[moved])
            b.append(node[first[moved]])
        return pa.table({"a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64())})

    return estimate


def _measurer(threshold: float):
    """Exact cosines: each vector's number of links in the block, and one link to follow."""

    def measure(block: pa.Table) -> pa.Table:
        node, links, to = [], [], []
        for rows in _by_length(block, "vector"):
            part = block.take(pa.array(rows)).sort_by("node")
            ids, copies, place = part["node"].to_numpy(), part["copies"].to_numpy(), part["part"].to_numpy()
            x = np.array(part["vector"].to_pylist(), np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            wanted = _within_bound(part, threshold)
            if part["crossed"][0].as_py():
                wanted &= place[:, None] != place[None, :]
            linked = exact_links(x, wanted, threshold)
            node.append(ids)
            links.append(linked @ copies)
            to.append(ids[_first_linked(linked)])
        return pa.table({k: pa.array(np.concatenate(v), pa.int64()) for k, v in (("node", node), ("links", links), ("to", to))})

    return measure


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns one row for each input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that can be reached, its own included) and ``kept``
    (whether it is that vector).

    Vectors that are NULL, empty or zero, or hold a NULL or a non-finite component, are linked
    with nothing, and vectors of different length aren't linked. Equal vectors are always
    linked. Rows without an id are linked like others but never name a component. The chance of
    missing a pair just at the threshold is ``MISSED``; closer pairs are missed more rarely.
    """
    work_folder(vectors.sparkSession, "embeddings")  # ensures a reliable checkpoint folder
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    count = nodes.count()
    bits = max(8, math.ceil(math.log2(count + 1)) + 2)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    codes = nodes.select("node", "vector").mapInArrow(_encoder(bits, tables), "node bigint, keys array<binary>, short binary, code binary, factor double").checkpoint()
    keyed = codes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("bucket"), F.max("node").alias("last")).where("bucket < last")
    members = keyed.join(shared, "key").select("bucket", "node").distinct().checkpoint()
    near = deal_blocks(members, "bucket", "node", BLOCK).select("cell", "node").distinct().join(codes.select("node", "short", "code", "factor"), "node")
    clusters = connected_components(near.groupBy("cell").applyInArrow(_estimator(threshold), "a bigint, b bigint"), "a", "b")

    clustered = clusters.withColumnsRenamed({"vertex": "node", "component": "cluster"}).checkpoint()
    dealt = deal_blocks(clustered, "cluster", "node", BLOCK).join(nodes.select("node", "vector", "copies"), "node").join(codes.select("node", "short", "code", "factor"), "node")
    measured = dealt.groupBy("cell", F.col("crossed")).applyInArrow(_measurer(threshold), "node bigint, links bigint, to bigint").checkpoint()
    links = measured.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(measured.where("node != to"), "node", "to").withColumnRenamed("vertex", "node")
    joined = nodes.join(links, "node", "left").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = joined.join(named, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (
        rows.where("vector is not null").join(found, "vector").select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
        .union(rows.where("vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
