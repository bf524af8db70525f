"""The prefix trie of a table of conversations: what they have in common from their first turn on.

Conversations are cut at half of the greatest depth, the halves are cut again, and so on. The
turns before a cut are named once, so a prefix of any depth gets its name from a few cuts. Totals go
the other way: those of the shallowest subtries first, each level grafting the totals of its
lower tries onto the tries above them. A trie of depth d takes about log2(d) steps, and no step needs
a whole conversation, or all conversations of a node, in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.ordering import number_rows
from ..plans.sizing import work_folder

MOST_HOT_NODES = 10_000
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def name_turns(conversations: DataFrame) -> DataFrame:
    """Number each conversation's turns: ``conv_id, depth, a, b, n_bytes``, without texts.

    ``conversations`` has ``conv_id, turn, role, text``. Depth 1 is the lowest ``turn``, NULL before all
    others; turns with equal numbers are ordered by hash. ``a`` and ``b`` together name role and text,
    ``n_bytes`` is the length of the text in UTF-8. A NULL role or text is an empty one.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("n_bytes"))
    return number_rows(turns, ["conv_id"], ["turn", "a", "b"], "depth").drop("turn")


def _prefix_names(turns: DataFrame, height: int) -> DataFrame:
    """Put the name of the first ``depth`` turns in place of each turn's own name ``a, b``."""
    named = turns.withColumns({"a": F.lit(0).cast("long"), "b": F.lit(0).cast("long")})
    before = F.col("depth") - 1
    for level in reversed(range(height.bit_length())):
        half = 1 << level
        # The names of all turns above a cut, made one by exclusive or: no order, no list.
        above = turns.where((F.col("n_turns") >= half) & (F.col("depth") > 0) & (before.bitwiseAND(half) == 0))
        cuts = above.groupBy(F.col("conv_id").alias("_conv"), F.shiftright(before, level + 1).cast("long").alias("_cut")).agg(
            F.bit_xor(F.xxhash64("a", "b", "depth")).alias("_a"), F.bit_xor(F.xxhash64("depth", "b", "a")).alias("_b"), F.count(F.lit(1)).alias("_n"),
        ).where(F.col("_n") == half).drop("_n")
        below = F.col("depth").bitwiseAND(half) != 0
        # Rows above the cut look for a key that no cut has, each its own, and stay as they are.
        key = F.when(below, F.shiftright("depth", level + 1)).otherwise(-1 - F.col("depth")).cast("long")
        named = named.join(cuts, (F.col("conv_id") == F.col("_conv")) & (key == F.col("_cut")), "left").withColumns({
            "a": F.when(below, F.xxhash64("a", "b", "_a", "_b")).otherwise(F.col("a")),
            "b": F.when(below, F.xxhash64("_b", "b", "_a", "a")).otherwise(F.col("b")),
        }).drop("_conv", "_cut", "_a", "_b")
    return named


def _graft_totals(totals: DataFrame, places: DataFrame, height: int) -> DataFrame:
    """Add to each node's ``n_leaves`` and ``saved_tokens`` those of all nodes below it."""
    for level in range(height.bit_length()):
        half = 1 << level
        lower = totals.where(F.col("depth") % (2 * half) == half)
        above = F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1))
        grafts = lower.select(F.col("conv_id").alias("member"), above.alias("depth"), "n_leaves", "saved_tokens")
        grafts = grafts.join(places, ["member", "depth"]).select("conv_id", "depth", "n_leaves", "saved_tokens")
        totals = totals.unionByName(grafts).groupBy("conv_id", "depth").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
        ).checkpoint()
    return totals


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of one node's members: their ids joined by commas."""
    for batch in batches:
        if not batch.num_rows:
            continue
        node, depth, member = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "depth", "member"))
        first = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (depth[1:] != depth[:-1])]))
        ids = [",".join(map(str, part.tolist())) for part in np.split(member, first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array(depth[first]), pa.array(member[first]), pa.array(ids)], ["conv_id", "depth", "member", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's stretches, which come one after another; only the hash is held."""
    names, now, digest = ["conv_id", "depth", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            if (node, depth) == now:
                digest.update(b"," + ids.encode())
                continue
            if now:
                done.append((*now, digest.hexdigest()))
            now, digest = (node, depth), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*now, digest.hexdigest())], names)


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending ids of the conversations that end at each node.

    Ids are sorted and joined in ranges, so a node where a large share of all conversations ends
    sends a few long strings to the task that hashes them.
    """
    order = ["conv_id", "depth", "member"]
    ranges = ends.repartitionByRange(*order).sortWithinPartitions(*order)
    joined = ranges.mapInArrow(_join_ids, "conv_id long, depth int, member long, ids string")
    ordered = joined.repartition("conv_id", "depth").sortWithinPartitions(*order)
    return ordered.mapInArrow(_hash_ids, "conv_id long, depth long, ends_sha256 string")


def _places(named: DataFrame, shared: DataFrame, n_rows: int) -> DataFrame:
    """For each conversation (``member``) and depth the node that it shares with others."""
    key = ["depth", "a", "b"]
    nodes = shared.select(*key, F.col("conv_id").alias("_node"))
    members = named.select(F.col("conv_id").alias("member"), *key, "n_turns")
    # A node with more than this share of all rows is one of MOST_HOT_NODES at most, so these are sent to all tasks.
    hot = F.col("n_convs") > n_rows / MOST_HOT_NODES
    tagged = members.join(F.broadcast(shared.where(hot).select(*key, F.col("conv_id").alias("_hot"))), key, "left")
    few = tagged.where("_hot IS NULL").join(shared.where(~hot).select(*key, F.col("conv_id").alias("_node")), key)
    many = tagged.where("_hot IS NOT NULL").withColumn("_node", F.col("_hot"))
    return few.unionByName(many).select("member", "depth", F.col("_node").alias("conv_id"), (F.col("depth") == F.col("n_turns")).alias("ends"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` is as ``name_turns`` returns it; a row of depth 0 makes a conversation a member of the
    root even if it has no turns. A node is known by ``conv_id``, the smallest conversation that starts
    with its turns, and ``depth``, their number. ``parent_conv_id`` is the parent's conversation (NULL
    for the root), ``n_convs`` counts the conversations that start so, ``n_children`` and ``n_leaves`` the
    nodes right below and the childless ones of the subtrie. ``saved_tokens`` is what storing each
    node's last text once would save, in bytes, over the subtrie. ``ends_sha256`` is the hash of the
    comma-joined ids of the conversations that end here. An empty table has no nodes.
    """
    work_folder(turns.sparkSession, "tries")  # ensures a reliable checkpoint folder
    columns = ["conv_id", "depth", "a", "b", "n_bytes"]
    zero = F.lit(0).cast("long")
    roots = turns.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    known = turns.where("depth > 0").select(*columns).join(roots, "conv_id")
    known = known.unionByName(roots.select("conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("n_bytes"), "n_turns")).checkpoint()
    size = known.agg(F.max("depth").alias("height"), F.count(F.lit(1)).alias("n")).first()
    named = _prefix_names(known, size["height"] or 0).checkpoint()

    is_last = F.col("depth") == F.col("n_turns")
    nodes = named.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.count(F.when(is_last, 1)).alias("n_ends"),
    ).checkpoint()
    shared = nodes.where("n_convs > 1")
    places = _places(named, shared, size["n"]).checkpoint()

    # A parent that no other conversation shares belongs to the same conversation.
    parents = places.select(F.col("member").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    linked = nodes.join(parents, ["conv_id", "depth"], "left").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("_parent", "conv_id")))
    linked = linked.select("conv_id", "depth", "n_convs", "n_bytes", "n_ends", "parent_conv_id", F.col("_parent").isNotNull().alias("_grafted")).checkpoint()
    children = linked.where("_grafted").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("_single")
    )
    own = linked.where("n_convs > 1").join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("n_children", zero).alias("n_children"),
        F.when(F.col("n_children").isNull(), F.lit(1)).otherwise(F.col("_single")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    ).checkpoint()
    deepest = own.agg(F.max("depth")).first()[0] or 0
    totals = _graft_totals(own.drop("n_children"), places.drop("ends"), deepest)
    digests = _end_digests(places.where("ends").select("conv_id", "depth", "member"))

    common = own.select("conv_id", "depth", "n_children").join(totals, ["conv_id", "depth"]).join(digests, ["conv_id", "depth"], "left")
    alone = F.col("n_convs") == 1
    ends = F.when(F.col("n_ends") == 0, F.lit(_NO_ENDS)).when(alone, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.col("ends_sha256"))
    return linked.join(common, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.when(alone, 1 - F.col("n_ends")).otherwise(F.col("n_children")).alias("n_children"),
        F.when(alone, F.lit(1).cast("long")).otherwise(F.col("n_leaves")).alias("n_leaves"),
        F.when(alone, zero).otherwise(F.col("saved_tokens")).alias("saved_tokens"), ends.alias("ends_sha256"),
    )
