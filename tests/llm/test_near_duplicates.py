"""Near-duplicate documents, vectors and passages against brute-force versions on small rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from sitegrid.llm import embeddings
from sitegrid.llm.embeddings import near_duplicate_vectors
from sitegrid.llm.minhash import drop_near_duplicates, near_duplicates
from sitegrid.llm.passages import compact_windows, may_share, repeated_passages


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: edited copies of a few originals, equal texts, and odd rows."""
    rng = random.Random(1)
    out = ["", None, " \t\n", "one", "One", "one two", "Ähnlich eins zwei drei vier fünf"]
    for _ in range(12):
        base = _words(rng, rng.randrange(20, 300))
        for edits in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            out.append(" ".join(copy))
    return out


def test_near_duplicates_match_brute_force(spark, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _smallest_reachable(sets, links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_short_texts_meet_without_any_luck(spark):
    rng = random.Random(13)
    pairs = [_words(rng, rng.randrange(8, 20)) for _ in range(200)]
    docs = [(2 * i + k, " ".join(words[k:])) for i, words in enumerate(pairs) for k in (0, 1)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), bands=1).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c d e f", "x"), (2, "a b c d e f", "x"), (1, "A b c d e f", "y"), (3, None, "z"), (None, "other words here", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bands string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [(False, 1), (False, 3), (True, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert repeated_passages(docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((20, 32))
    vectors = np.concatenate([base + rng.standard_normal(base.shape) * s for s in (0, 0.05, 0.15, 0.3, 0.5)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(500, [float(x) for x in vectors[0]])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in rows]
    want = _smallest_reachable(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    odd = [(600, None), (601, []), (602, [0.0] * 32), (603, [1.0, None]), (604, [float("nan")] * 2), (605, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert {i: got[i]["n_links"] for i in ids} == dict(zip(ids, linked.sum(1).tolist(), strict=True))
    assert {i: got[i]["component_id"] for i in ids} == want
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _ in odd)


def test_vectors_of_one_topic_are_mostly_left_to_the_bound():
    """Vectors around 4 topics, none of them near duplicates: few cosines are computed, and those that link are all found."""
    rng = np.random.default_rng(5)
    x = np.repeat(rng.standard_normal((4, 64)), 100, 0) + 0.6 * rng.standard_normal((400, 64))
    x[1], x[101] = x[0] + 0.01, x[100] * 2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(x.tolist())], ["node", "vector"])
    codes = pa.Table.from_batches(list(embeddings._encoder(8, 1)(iter([batch]))))
    wanted = embeddings._within_bound(codes, 0.95)
    cosines = x @ x.T
    linked = embeddings.exact_links(x, wanted, 0.95)
    assert (linked == (cosines >= 0.95) & ~np.eye(400, dtype=bool)).all() and linked.sum() == 4
    assert np.triu(wanted, 1).sum() < 0.2 * np.triu(cosines > 0.6, 1).sum()


def test_compact_windows_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        hashes = np.concatenate([[0], rng.permutation(50) + 1, [0], rng.permutation(30) + 100, [0]]).astype(np.uint64)
        want = set()
        for place in np.flatnonzero(hashes):
            first = last = place
            while hashes[first - 1] > hashes[place]:
                first -= 1
            while hashes[last + 1] > hashes[place]:
                last += 1
            if last - first + 1 >= 7:
                want.add((place, first, last))
        assert {tuple(w) for w in compact_windows(hashes, 7)} == want


def test_repeated_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    shared = _words(rng, 60)
    rows = [(i, " ".join(_words(rng, 80 + 30 * i) + shared + _words(rng, 90))) for i in range(5)]
    rows += [(10, " ".join(_words(rng, 300))), (11, " ".join(shared[:30])), (12, None), (None, " ".join(shared))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 3, 4} and {r["source_id"] for r in found} == {0}
    for r in found:
        start = 80 + 30 * r["doc_id"]
        assert r["start"] <= start + 1 and r["end"] >= start + 59


def test_every_shared_stretch_of_two_documents_is_found(spark):
    rng = random.Random(9)
    header, footer = _words(rng, 60), _words(rng, 80)
    rows = [(i, " ".join(header + _words(rng, 200) + footer)) for i in range(2)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["start"], r["end"], r["source_start"], r["source_end"]) for r in found) == [(1, 0, 60, 0, 60), (1, 260, 340, 260, 340)]


def test_a_shorter_copy_in_the_first_document_hides_no_passage(spark):
    rng = random.Random(10)
    rows = []
    for k in range(0, 60, 3):
        shared = _words(rng, 60)
        rows += [(k + i, " ".join(_words(rng, 70) + shared[:n] + _words(rng, 70))) for i, n in enumerate((45, 60, 60))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["source_id"], r["start"], r["end"]) for r in found) == [(k + 2, k + 1, 70, 130) for k in range(0, 60, 3)]


def test_partial_copies_never_stand_between_full_ones(spark):
    """Heads and tails of a passage lie before and between its full copies; each full copy but the first is found."""
    rng = random.Random(13)
    rows, want = [], set()
    for k in range(0, 1000, 10):
        shared = _words(rng, 56 + k % 7)
        parts = [shared[:45], shared[-45:], shared, shared[5:50], shared[:49], shared, shared[-49:], shared[3:51], shared]
        rows += [(k + i, " ".join(_words(rng, 60) + part + _words(rng, 60))) for i, part in enumerate(parts)]
        want |= {(k + 5, len(shared)), (k + 8, len(shared))}
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["end"] - r["start"]) for r in found if r["start"] == 60 and r["similarity"] == 1} == want
    assert {r["doc_id"] for r in found} == {doc for doc, _ in want}


def test_any_earlier_holder_of_a_passage_is_found(spark):
    """An edited copy whose only full source stands between holders of mere parts, and one whose source has its opening twice."""
    rng = random.Random(14)
    rows, want = [], set()
    for k in range(0, 300, 10):
        shared = _words(rng, 52)
        head, tail, edited = shared[:30], shared[22:], shared[:26] + ["edit"] + shared[27:]
        parts = [head, tail, shared, head, tail, head, tail, edited]
        rows += [(k + i, " ".join(_words(rng, 60) + part + _words(rng, 60))) for i, part in enumerate(parts)]
        want.add((k + 7, k + 2))
    twice = _words(rng, 55)
    rows += [(1000, " ".join(twice[:25] + _words(rng, 150) + twice)), (1001, " ".join(_words(rng, 60) + twice + _words(rng, 60)))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in found} == want | {(1001, 1000)}


def test_each_occurrence_within_a_document_is_found(spark):
    rng = random.Random(11)
    shared = _words(rng, 60)
    rows = [(1, " ".join(shared)), (2, " ".join(shared[20:40] + _words(rng, 100) + shared + _words(rng, 100) + shared))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["start"], r["end"]) for r in found) == [(120, 180), (280, 340)]


def test_short_near_copies_are_never_missed(spark):
    rng = random.Random(12)
    rows = []
    for k in range(0, 600, 2):
        shared = _words(rng, 51)
        edited = shared[: 15 + k % 20] + ["edit"] * (k % 3) + shared[16 + k % 20 :]
        rows += [(k, " ".join(_words(rng, 60) + shared + _words(rng, 60))), (k + 1, " ".join(_words(rng, 90) + edited + _words(rng, 30)))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["source_id"]) for r in found.collect()} == {(k + 1, k) for k in range(0, 600, 2)}


def test_texts_with_only_a_common_line_or_word_are_never_paired():
    """300 texts around one line and 300 around a word said 40 times: only those that share a whole passage are paired."""
    rng = np.random.default_rng(15)
    other = lambda n: rng.integers(1, 2**32, n, dtype=np.uint32)
    line, word = other(25), np.full(40, 7, np.uint32)
    near = [np.concatenate([other(40), middle, other(40)]) for middle in (line, word) for _ in range(300)]
    near[299], near[599] = np.concatenate([other(30), near[10][35:90], other(30)]), np.concatenate([near[310][:60], other(60)])
    seed, rank = np.repeat([1, 2], 300), np.arange(600)
    own, earlier = may_share(seed, rank % 2 == 1, rank, near, 46, 75)
    assert list(zip(own.tolist(), earlier.tolist(), strict=True)) == [(299, 10), (599, 310)]
