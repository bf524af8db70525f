"""Find passages that repeat across documents, by compact windows of min-hashes.

Two passages as similar as asked for always share a run of some words without any edit. Of every
window of word runs half as long, the one with the smallest hash is kept as a seed, so each such
shared run has the same seed in both texts. Each document is first compared with two of those that
hold the same seed. Seeds that lie in none of the passages found so are then held against all other
documents with the seed, block against block inside tasks, so that no pair is written as a row
unless it shares a passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small, work_folder
from .shingles import SHINGLE_WORDS, mix, shingle_hashes, slices, word_hashes

PASSAGE_WORDS = 50
DRIFT = 32  # words by which neighbouring seeds of one passage may shift against each other
BLOCK_PLACES = 1000  # stretches with one seed that are held against as many others at a time
LOOKED_UP = 1 << 20  # holders of shingles that are looked up at a time
WHOLE = 1 << 28  # more shingles than any text has


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The pick (minimum or maximum) of every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def compact_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rows (place, first, last) of all windows of at least ``width`` hashes.

    ``hashes`` holds texts end to end, each with a 0 before and after it. Every subsequence of a
    text from ``first`` to ``last`` that holds ``place`` has its minimum there.
    """
    if len(hashes) < width:
        return np.zeros((0, 3), np.int64)
    edge = np.zeros(width - 1, hashes.dtype)
    lowest = np.concatenate([edge, _slide(hashes, width, np.minimum), edge])
    # Places that are the minimum of some run; a window's smaller neighbours are always among them.
    places = np.flatnonzero((_slide(lowest, width, np.maximum) == hashes) | (hashes == 0))
    values = hashes[places].tolist()
    before, after, open_ = [-1] * len(values), [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] >= value:
            after[open_.pop()] = i
        before[i] = open_[-1] if open_ else -1
        # A repeated 0 ends a text; it closes all that came before.
        open_.append(i)
    bounds = np.concatenate([places, [len(hashes), -1]])
    first, last = bounds[before] + 1, bounds[after] - 1
    real = (hashes[places] > 0) & (last - first + 1 >= width)
    return np.stack([places, first, last], 1)[real]


def unedited_run(width: int, percent: int) -> int:
    """Shingles that two passages of at least ``width`` shingles share in one run at least.

    Each edit between two runs takes four shingles or more from either side, so a similarity of
    ``percent`` leaves room for few edits in short passages, and long ones have longer runs.
    """
    if percent >= 100:
        return width
    shared = lambda edits: max(percent * width / 100, 2 * (SHINGLE_WORDS - 1) * edits * percent / (100 - percent))
    return min(math.ceil(shared(edits) / (edits + 1)) for edits in range(width))


def _seeds(words: np.ndarray, first: np.ndarray, long: np.ndarray, size: int, width: int) -> tuple[np.ndarray, ...]:
    """Owner (index in ``long``), hash and place of the seeds of all ``long`` texts.

    A seed is the run of ``size`` words with the smallest hash among ``width`` neighbouring runs.
    """
    runs, begin = shingle_hashes(words, first, size)
    sizes = np.diff(begin)[long]
    origin = np.concatenate([[0], np.cumsum(sizes + 1)])  # of each text's leading 0
    kept = np.concatenate([np.arange(begin[i], begin[i + 1]) for i in long])
    padded = np.zeros(origin[-1] + 1, np.uint64)
    padded[np.arange(len(kept)) + np.repeat(np.arange(1, len(long) + 1), sizes)] = np.maximum(runs[kept], np.uint64(1))
    at = compact_windows(padded, width)[:, 0]
    owner = np.searchsorted(origin, at, side="right") - 1
    return owner, padded[at].view(np.int64), (at - origin[owner] - 1).astype(np.int32)


def _seed_maker(passage_words: int, run_words: int, size: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = word_hashes(batch["text"])
            long = np.flatnonzero(np.diff(first) >= passage_words)
            if not len(long):
                continue
            owner, seed, place = _seeds(words, first, long, size, run_words - size + 1)
            # One row for each seed of a text, with all its places.
            order = np.lexsort((place, seed, owner))
            owner, seed, place = owner[order], seed[order], place[order]
            new = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])])[: len(seed)])
            copies = np.diff(new, append=len(seed))
            again = np.ones(len(seed), bool)
            again[new] = False
            bounds = np.concatenate([[0], np.cumsum(copies - 1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(long[owner[new]])), pa.array(seed[new]), pa.array(place[new]),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(place[again]), mask=pa.array(copies == 1))],
                ["doc_id", "seed", "place", "again"],
            )

    return make


def _shingle_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, begin = shingle_hashes(*word_hashes(batch["text"]))
        data = [shingles[a:b].astype(np.uint32).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "shingles"])


def _lined_up(own: np.ndarray, other: np.ndarray, percent: int) -> tuple[int, int, float] | None:
    """The stretch of ``other`` that is most like ``own``, and their similarity."""
    places, best = np.flatnonzero(np.isin(other, own)), None
    if not len(places):
        return None
    mine = np.unique(own)
    for size in (len(own), 100 * len(own) // percent):  # what recurs elsewhere in the other text is left out
        near = np.searchsorted(places, places + size) - np.arange(len(places))
        begin = int(np.argmax(near))
        first, end = int(places[begin]), int(places[begin + near[begin] - 1]) + 1
        theirs = np.unique(other[first:end])
        common = len(np.intersect1d(mine, theirs, assume_unique=True))
        similarity = common / (len(mine) + len(theirs) - common)
        if best is None or similarity > best[2]:
            best = first, end, similarity
    return best


def _stretches(held: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Stretches that may be a passage, the most promising first: longest with edits, densest, without any."""
    even = 2 * percent / (100 + percent)  # share of either side at that similarity, if both have as many edits
    for share in (percent / 100, even, 1.0):
        loss = share / (1 - share) if share < 1 else len(held) + 1.0
        gain = np.concatenate([[0], np.cumsum(np.where(held, 1.0, -loss))])
        highest = np.maximum.accumulate(gain[::-1])  # from each place to the end, last place first
        ends = len(held) - np.searchsorted(highest, gain - 1e-6)
        start = int(np.argmax(ends - np.arange(len(gain))))
        inside = start + np.flatnonzero(held[start : ends[start]])
        if len(inside):
            yield int(inside[0]), int(inside[-1]) + 1
        end = int(np.argmax(gain - np.minimum.accumulate(gain)))
        yield int(np.argmin(gain[: end + 1])), end


def common_passages(own: np.ndarray, other: np.ndarray, width: int, percent: int) -> list[tuple[int, int, int, int, float]]:
    """All passages of ``own`` that ``other`` holds too: both spans of shingles and their similarity.

    What lies before and after a passage is searched in the same way.
    """
    held = np.isin(own, other)
    found, left = [], [(0, len(own))]
    while left:
        low, high = left.pop()
        if high - low < width or 100 * held[low:high].sum() < percent * width:
            continue
        tried = None
        for start, end in _stretches(held[low:high], percent):
            tried = tried or (low + start, low + end)
            match = _lined_up(own[low + start : low + end], other, percent) if end - start >= width else None
            if match and 100 * match[2] >= percent:
                tried = low + start, low + end
                found.append((*tried, *match))
                break
        left += [(low, tried[0]), (tried[1], high)]
    return sorted(found)


def _verifier(width: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (own, other, lo, other_lo) in enumerate(zip(*(batch[c].to_pylist() for c in ("own", "other", "lo", "other_lo")), strict=True)):
                extra = SHINGLE_WORDS - 1
                for found in common_passages(np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32), width, percent):
                    rows.append((i, found[0] + lo, found[1] + lo + extra, found[2] + other_lo, found[3] + other_lo + extra, found[4]))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            take = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(take), *(pa.array(columns[k], pa.int64()) for k in (1, 2)), batch["source_id"].take(take),
                 *(pa.array(columns[k], pa.int64()) for k in (3, 4)), pa.array(columns[5], pa.float64())],
                ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"],
            )

    return verify


def _runs(near: list[np.ndarray], at: np.ndarray, run: int, spare: int) -> np.ndarray:
    """For each text a hash of every run of ``run`` shingles that begins at most ``spare`` before its place ``at``."""
    around = np.stack([np.pad(x, (spare, spare + run))[i : i + spare + run] for x, i in zip(near, at, strict=True)])
    hashes = np.zeros((len(near), spare + 1), np.uint64)
    for k in range(run):
        hashes = mix(hashes + around[:, k : k + spare + 1])
    return hashes


def _leaves_room(own: np.ndarray, held: np.ndarray, at: int, width: int, percent: int, edited: bool = True) -> np.ndarray:
    """Rows of ``held`` that leave room for a passage of ``width`` shingles or more of ``own`` around ``at``.

    A passage begins and ends with a shingle that is held.

    ``percent`` of a passage's different shingles must be held. Shingles that recur count once on
    either side of ``at`` if held, and once in all if not, so no passage is ruled out. Where held
    shingles resume after others, the other text is edited too, which takes four shingles or more
    from it as well (see ``unedited_run``), unless they recur. Not ``edited`` leaves that out, so that
    who holds more always leaves more room.
    """
    if len(own) < width:
        return np.zeros(len(held), bool)
    each = percent / (100 - percent) if percent < 100 else len(own) + 1.0
    new = np.zeros(len(own), np.float32)
    new[at + np.unique(own[at:], return_index=True)[1]] = 1
    new[at - 1 - np.unique(own[:at][::-1], return_index=True)[1]] = 1
    lost = new * np.float32(each)
    lost[:at][np.isin(own[:at], own[at:])] = 0
    edit = np.zeros(held.shape, np.float32)
    if edited and lost.all():
        edit[:, 1:] = (SHINGLE_WORDS - 1) * each * (held[:, 1:] & ~held[:, :-1])
    gain = np.zeros((len(held), len(own) + 1), np.float32)
    np.cumsum(np.where(held, new, -lost) - edit, 1, out=gain[:, 1:])
    # What was taken off where they resume does not count for a passage that begins there.
    lowest = np.minimum.accumulate(np.where(held[:, : at + 1], gain[:, : at + 1] - edit[:, : at + 1], np.inf), 1)
    ends = np.arange(max(at + 1, width), gain.shape[1])
    return (held[:, ends - 1] & (gain[:, ends] - lowest[:, np.minimum(at, ends - width)] > -1e-2)).any(1)


def _fewest(key: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """For each text the fewest different shingles that ``width`` neighbouring ones have; ``width`` + 1 if it is shorter.

    ``key`` holds the texts end to end, no shingle in two of them; they start at ``begin``.
    """
    order = np.argsort(key, kind="stable")
    before = np.full(len(key), -1)
    again = np.flatnonzero(key[order][1:] == key[order][:-1])
    before[order[again + 1]] = order[again]
    start = np.flatnonzero(np.arange(len(key)) + width <= np.repeat(np.append(begin[1:], len(key)), np.diff(begin, append=len(key))))
    different = np.full(len(key), width + 1)
    different[start] = sum((before[start + k] < start).astype(np.int64) for k in range(width))
    return np.minimum.reduceat(different, begin)


def may_share(seed: np.ndarray, is_open: np.ndarray, rank: np.ndarray, near: list[np.ndarray], width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Open rows, each with a row of its seed and a smaller rank that may hold a passage of ``width`` shingles too.

    ``percent`` of a passage's different shingles must be held. A row's most common ones are not
    looked up as long as they are fewer than that: who holds no others holds too little. So rows that
    have only a common line or a repeated word in common are never paired, however many there are.
    """
    sizes = np.array([len(x) for x in near])
    row, begin = np.repeat(np.arange(len(near)), sizes), np.cumsum(sizes) - sizes
    of_seed = np.unique(seed, return_inverse=True)[1].astype(np.uint64) << np.uint64(32)
    values, key = np.unique(of_seed[row] | np.concatenate(near), return_inverse=True)
    key += row * len(values)
    least = -(-percent * _fewest(key, begin, width) // 100)
    least[sizes < width] = sizes.max() + 1
    row, key = np.divmod(np.unique(key), len(values))
    # Holders are sorted by shingle and rank, so those to look at are a slice.
    first, own = key * (int(rank.max()) + 1), is_open[row]
    order = np.argsort((first + rank[row])[~own], kind="stable")
    holders, held = row[~own][order], (first + rank[row])[~own][order]
    row, first = row[own], first[own]
    begin = np.searchsorted(held, first)
    count = np.searchsorted(held, first + rank[row]) - begin
    order = np.lexsort((-count, row))
    row, begin, count = row[order], begin[order], count[order]
    rare = (np.arange(len(row)) - np.searchsorted(row, row) + 1 >= least[row]) & (count > 0)
    row, begin, count = row[rare], begin[rare], count[rare]
    pairs = [np.zeros(0, np.int64)]
    for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(np.cumsum(count) // LOOKED_UP)) + 1):
        n = count[some]
        at = np.arange(n.sum()) + np.repeat(begin[some] - np.cumsum(n) + n, n)
        pairs.append(np.unique(np.repeat(row[some], n) * len(near) + holders[at]))
    return np.divmod(np.unique(np.concatenate(pairs)), len(near))


def _meeter(passage_words: int, percent: int, size: int):
    """Finds, for each open place of a seed, the earlier document that shares most of a passage there."""
    width = passage_words - SHINGLE_WORDS + 1
    run = unedited_run(width, percent)
    spare = run + SHINGLE_WORDS - 1 - size

    def meet(cell: pa.Table) -> pa.Table:
        rank = pc.rank(cell["doc_id"], tiebreaker="dense").to_numpy().astype(np.int64)
        stretches = [np.frombuffer(x, np.uint32) for x in cell["near"].to_pylist()]
        own, other = may_share(cell["seed"].to_numpy(), cell["open"].to_numpy(), rank, stretches, width, percent)
        ids = cell["doc_id"].combine_chunks()
        if not len(own):
            return pa.table({"doc_id": ids[:0], "source_id": ids[:0]})
        # Shingles are numbered, so that looking one up is reading a place of an array; 0 fills up short texts.
        used = np.unique(np.concatenate([own, other]))
        values, number = np.unique(np.concatenate([stretches[i] for i in used]), return_inverse=True)
        sizes = np.array([len(stretches[i]) for i in used])
        wide = np.zeros((len(used), sizes.max()), np.int32)
        wide[np.arange(wide.shape[1]) < sizes[:, None]] = number + 1
        # Every place has its own surroundings.
        places, near, at, spots = cell["at"].to_pylist(), [], [], []
        codes = np.zeros((sum(len(places[i]) for i in used), passage_words + passage_words + size + 1), np.int32)
        for row, i in enumerate(used):
            spots.append(np.arange(len(near), len(near) + len(places[i])))
            for place in places[i]:
                low = max(0, place - passage_words)
                near.append(stretches[i][low : place + passage_words + size + 1])
                codes[len(near) - 1, : len(near[-1])] = wide[row, low : low + len(near[-1])]
                at.append(place - low)
        at = np.array(at)
        runs, column, met = _runs(near, at, run, spare), np.zeros(len(values) + 1, np.int32), set()

        def held_by(i: int, others: np.ndarray) -> np.ndarray:
            mine = codes[i, : len(near[i])]
            column[mine] = np.arange(1, len(mine) + 1)
            held = np.zeros((len(others), len(mine) + 1), bool)
            np.put_along_axis(held, column[others], True, 1)
            held = held[:, column[mine]]
            column[mine] = 0
            return held

        for pairs in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
            mine, rows = own[pairs[0]], other[pairs][np.argsort(rank[other[pairs]], kind="stable")]
            theirs = np.searchsorted(used, rows)
            for i in spots[np.searchsorted(used, mine)]:
                held = held_by(i, wide[theirs])
                room = np.flatnonzero(_leaves_room(near[i], held, at[i], width, percent, edited=False))
                # The source that holds most counts. No place holds more than its stretch, so the search ends early.
                most = held[room].sum(1)
                order = np.argsort(-most, kind="stable")
                room, most, best, done, step = theirs[room[order]], most[order], None, 0, 1
                while done < len(room) and (best is None or best[0] < most[done] or best[0] == most[done] < best[1]):
                    some = slice(done, done + step)
                    done, step = done + step, 4 * step
                    able, owner = np.concatenate([spots[j] for j in room[some]]), np.repeat(np.arange(len(room))[some], [len(spots[j]) for j in room[some]])
                    same = (runs[able] == runs[i]).any(1)
                    able, owner = able[same], owner[same]
                    if not len(able):
                        continue
                    held = held_by(i, codes[able])
                    likely = np.flatnonzero(_leaves_room(near[i], held, at[i], width, percent))
                    total = held.sum(1)
                    for j in likely[np.lexsort((rank[used[room[owner[likely]]]], -total[likely]))]:
                        if best and (-total[j], rank[used[room[owner[j]]]]) >= (-best[0], rank[best[2]]):
                            break
                        if any(start <= at[i] < end for start, end, *_ in common_passages(near[i], near[able[j]], width, percent)):
                            best = total[j], most[owner[j]], used[room[owner[j]]]
                            break
                if best:
                    met.add((int(mine), int(best[2])))
        found, source = (pa.array([pair[k] for pair in sorted(met)], pa.int64()) for k in (0, 1))
        return pa.table({"doc_id": ids.take(found), "source_id": ids.take(source)})

    return meet


def _compare(rows: DataFrame, regions: DataFrame, width: int, percent: int) -> DataFrame:
    """The passages that two documents share in the given ``regions``: shingles ``lo`` to ``hi`` and ``other_lo`` to ``other_hi``."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = _shingled(rows, regions.select("doc_id").union(regions.select("source_id")))
    pairs = regions.join(texts, "doc_id").withColumn("own", _cut("lo", "hi")).drop("shingles")
    pairs = pairs.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id").select(
        "doc_id", "source_id", "own", _cut("other_lo", "other_hi").alias("other"), "lo", "other_lo"
    )
    return pairs.mapInArrow(
        _verifier(width, percent),
        f"doc_id {kind}, start bigint, end bigint, source_id {kind}, source_start bigint, source_end bigint, similarity double",
    )


def _shingled(rows: DataFrame, needed: DataFrame) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()
    some = rows.join(broadcast_if_small(needed.distinct(), 1_000_000), "doc_id", "left_semi")
    return some.mapInArrow(_shingle_bytes, f"doc_id {kind}, shingles binary")


def _cut(lo: str, hi: str) -> Column:
    return F.substring(F.col("shingles"), (4 * F.col(lo) + 1).cast("int"), (4 * (F.col(hi) - F.col(lo) + 1)).cast("int"))


def _all_places(place: str, again: str) -> Column:
    return F.explode(F.concat(F.array(place), F.coalesce(again, F.array().cast("array<int>"))))


def _other_sources(rows: DataFrame, held: DataFrame, found: DataFrame, passage_words: int, percent: int, size: int) -> DataFrame:
    """Pairs ``doc_id, source_id`` that share a passage around a seed that lies in none of the passages ``found``.

    ``held`` has the holders of each seed but the first, which stands beside them.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    # The first two places of a seed that a document was compared with may be all there are.
    left = held.where("rank > 3 or first_again is not null or before_again").select("seed", "rank", "doc_id", _all_places("place", "again").alias("place"))
    spans = found.select(F.col("doc_id").alias("_doc"), "start", "end")
    covered = (F.col("doc_id") == F.col("_doc")) & (F.col("start") <= F.col("place")) & (F.col("place") + size <= F.col("end"))
    left = left.join(spans, covered, "left_anti")
    # A repeated word has a seed at each of its places; neighbouring ones go together.
    together = lambda places, *more: places.groupBy("seed", "doc_id", F.floor(F.col("place") / passage_words)).agg(F.sort_array(F.collect_set("place")).alias("places"), *more)
    left = together(left, F.max("rank").alias("rank")).checkpoint()

    parts = lambda n: F.ceil(n / BLOCK_PLACES).cast("int")
    groups = left.groupBy("seed").agg(parts(F.count(F.lit(1))).alias("own_parts"), parts(F.max("rank")).alias("parts"), F.max("doc_id").alias("last"))
    groups = groups.checkpoint()
    few = broadcast_if_small(groups, 1_000_000)
    later = held.join(few, "seed").where("doc_id < last")
    holders = later.select("seed", "doc_id", _all_places("place", "again").alias("place")).union(
        held.where("rank = 2").join(few, "seed").select("seed", "first.doc_id", _all_places("first.place", "first_again").alias("place"))
    )
    places = left.select("seed", "doc_id", "places", F.lit(True).alias("open")).union(together(holders).select("seed", "doc_id", "places", F.lit(False))).checkpoint()
    lo, hi = F.greatest(F.lit(0), F.array_min("places") - passage_words), F.array_max("places") + passage_words + size
    near = places.join(_shingled(rows, places.select("doc_id")), "doc_id").withColumns({"lo": lo, "hi": hi})
    near = near.select("seed", "open", "doc_id", F.transform("places", lambda place: place - F.col("lo")).alias("at"), _cut("lo", "hi").alias("near"))
    # Documents with the same surroundings of a seed stand for each other as sources.
    sources = near.where("not open").groupBy("seed", "near", "at").agg(F.min("doc_id").alias("doc_id"))
    near = near.where("open").unionByName(sources.withColumn("open", F.lit(False))).join(few, "seed")

    # Every open place meets every source in one cell; seeds with few places share cells.
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    near = near.withColumn("own_part", F.explode(F.when(F.col("open"), F.array(part("own_parts"))).otherwise(every("own_parts"))))
    near = near.withColumn("part", F.explode(F.when(F.col("open"), every("parts")).otherwise(F.array(part("parts")))))
    shared = F.pmod(F.xxhash64("seed"), F.lit(max(1, groups.count() // 20)))
    cell = F.when((F.col("parts") == 1) & (F.col("own_parts") == 1), shared).otherwise(F.xxhash64("seed", "own_part", "part"))
    # The rows are few for the work in them, so they are spread over all tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = near.select("seed", "open", "doc_id", "at", "near", cell.alias("cell")).repartition(tasks, "cell")
    met = dealt.groupBy("cell").applyInArrow(_meeter(passage_words, percent, size), f"doc_id {kind}, source_id {kind}")
    return met.distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage_words: int = PASSAGE_WORDS, percent: int = 75) -> DataFrame:
    """Passages of at least ``passage_words`` words that also stand in a document with a smaller id.

    Returns ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end`` (word
    positions, ends exclusive) and ``similarity``, the Jaccard similarity of the two passages'
    shingles, at least ``percent``. A passage that many documents share is reported once for each
    of them, against the first one unless a later one holds more of it, so rows grow with the
    documents and not with their pairs. Whichever earlier document holds a passage, it is reported
    unless the runs of words that both share lie in passages reported already. NULL, empty and short texts and rows without an id are
    never reported.
    """
    work_folder(docs.sparkSession, "passages")  # ensures a reliable checkpoint folder
    width = passage_words - SHINGLE_WORDS + 1
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    run_words = unedited_run(width, percent) + SHINGLE_WORDS - 1
    size = (run_words + 1) // 2
    seeds = rows.mapInArrow(_seed_maker(passage_words, run_words, size), f"doc_id {kind}, seed bigint, place int, again array<int>")

    # The first holder of a seed may have less of a passage than a later one, so the one just before counts too.
    holders, holder = Window.partitionBy("seed").orderBy("doc_id"), F.struct("doc_id", "place")
    so_far = holders.rowsBetween(Window.unboundedPreceding, 0)
    held = seeds.select(
        "seed", "doc_id", "place", "again", F.row_number().over(holders).alias("rank"), F.first(holder).over(so_far).alias("first"),
        F.first("again").over(so_far).alias("first_again"), F.lag(holder).over(holders).alias("before"), F.lag(F.col("again").isNotNull()).over(holders).alias("before_again"),
    ).where("rank > 1").persist(StorageLevel.MEMORY_AND_DISK)
    links = held.select("doc_id", "place", "again", F.explode(F.array_distinct(F.array("first", "before"))).alias("source")).where("source.doc_id < doc_id")
    links = links.select("doc_id", F.col("source.doc_id").alias("source_id"), F.col("source.place").alias("at"), _all_places("place", "again").alias("place"))
    met = links.groupBy("doc_id", "source_id", (F.col("place") - F.col("at")).alias("shift")).agg(F.min("place").alias("lo"), F.max("place").alias("hi"))
    shifts = Window.partitionBy("doc_id", "source_id").orderBy("shift")
    apart = met.withColumn("apart", F.coalesce((F.col("shift") - F.lag("shift").over(shifts) > DRIFT).cast("int"), F.lit(0)))
    regions = apart.withColumn("region", F.sum("apart").over(shifts)).groupBy("doc_id", "source_id", "region").agg(
        F.greatest(F.lit(0), F.min("lo") - passage_words).alias("lo"), (F.max("hi") + passage_words + size).alias("hi"), F.min("shift").alias("least"), F.max("shift").alias("most")
    )
    regions = regions.select(
        "doc_id", "source_id", "lo", "hi", F.greatest(F.lit(0), F.col("lo") - F.col("most") - DRIFT).alias("other_lo"), (F.col("hi") - F.col("least") + DRIFT).alias("other_hi")
    ).checkpoint()
    found = _compare(rows, regions, width, percent).checkpoint()

    others = _other_sources(rows, held, found, passage_words, percent, size)
    whole = {"lo": F.lit(0), "hi": F.lit(WHOLE), "other_lo": F.lit(0), "other_hi": F.lit(WHOLE)}
    others = others.withColumns(whole).checkpoint()
    held.unpersist()
    found = found.union(_compare(rows, others, width, percent))
    # Of passages that lie within each other the longest is reported, and of equal ones the first source's.
    wider = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "source_id", "source_start").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("_reach", F.max("end").over(wider)).where("_reach is null or _reach < end").drop("_reach")
