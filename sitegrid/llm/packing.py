"""Pack documents into training sequences of several permitted lengths.

Documents are dealt to shards of bounded size and each shard is packed on its own, largest
piece first, into the open sequence that it fills best. Which length a new sequence gets is
settled jointly: a shard is packed once for every smallest length that may be opened, each
sequence is cut down to the shortest length that holds its contents, and the cheapest of
these packings stays.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.sizing import work_folder
from .mixing import word_count

LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 10_000  # pieces packed in one go; more waste little less
ATTENTION_LENGTH = 16_384  # length at which attention costs as much as the rest of a step


def sequence_cost(length: int) -> float:
    """Cost of one training step on a sequence: linear layers plus quadratic attention."""
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(sizes: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost):
    """Pack ``sizes`` (none above the largest length): each piece's sequence and offset in it,
    and each sequence's length."""
    lengths = sorted(lengths)
    order = np.argsort(-np.asarray(sizes, np.int64), kind="stable")
    best = None
    for least in lengths:
        room: list[tuple[int, int]] = []  # free space and number of every sequence not yet full
        opened: list[int] = []
        number, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for piece in order.tolist():
            size = int(sizes[piece])
            at = bisect_left(room, (size, -1))
            if at < len(room):
                free, bin_no = room.pop(at)
            else:
                fits = [x for x in lengths if x >= max(size, least)]
                free, bin_no = min(fits, key=lambda x: (cost(x) / x, x)), len(opened)
                opened.append(free)
            number[piece], offset[piece] = bin_no, opened[bin_no] - free
            if free > size:
                insort(room, (free - size, bin_no))
        used = np.zeros(len(opened), np.int64)
        np.add.at(used, number, np.asarray(sizes, np.int64))
        final = [lengths[bisect_left(lengths, int(u))] for u in used]
        total = sum(map(cost, final))
        if best is None or total < best[0]:
            best = total, number, offset, np.array(final, np.int64)
    return best[1:]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: Column | None = None,
    lengths: Sequence[int] = LENGTHS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Lay out every document in sequences: one row for each piece of a document.

    ``size`` is a document's length in the unit of ``lengths``, its word count by default; pass
    a column of token counts to pack tokens. A document above the largest length is cut into
    pieces of that length and a rest. Returns ``doc_id``, ``piece`` (from 0), ``start`` (of the
    piece in its document), ``size``, ``sequence_id``, ``offset`` (of the piece in its sequence)
    and ``sequence_length``. Documents of size 0, NULL texts among them, take no room and are
    left out. Repeated rows are packed as often as they occur.
    """
    work_folder(docs.sparkSession, "packing")  # ensures a reliable checkpoint folder
    longest = max(lengths)
    sized = docs.select(F.col(id_col).alias("doc_id"), (word_count(F.col(text_col)) if size is None else size.cast("long")).alias("total"))
    pieces = sized.where("total > 0").select("*", F.explode(F.expr(f"sequence(0, (total - 1) div {longest})")).alias("piece"))
    pieces = pieces.select(
        "doc_id", "piece", (F.col("piece") * longest).alias("start"), F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    shards = pieces.count() // shard_pieces + 1
    id_type = pieces.schema["doc_id"].dataType.simpleString()

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("row")
        number, offset, length = best_fit(shard["size"].to_numpy(), lengths)
        shard["sequence_id"] = shard["shard"] * 2**32 + number
        shard["offset"], shard["sequence_length"] = offset, length[number]
        return shard[["doc_id", "piece", "start", "size", "sequence_id", "offset", "sequence_length"]]

    return pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).groupBy("shard").applyInPandas(
        pack, f"doc_id {id_type}, piece bigint, start bigint, size bigint, sequence_id bigint, offset bigint, sequence_length bigint"
    )
