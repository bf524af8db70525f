"""Secrets, toxicity, URL rules, mixing, packing, fingerprints and resampling on small rows."""

from __future__ import annotations

import bisect
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sitegrid.llm import imatch, importance, mixing, packing, secrets, toxicity, url_filter

# Credentials in these tests are made up.
KEY_ID = "AKIA" + "EXAMPLE0EXAMPLE0"


def test_strong_secrets_match_python(spark):
    texts = ["", None, "password: abc", 'Token = "abcdef12" x', f"é {KEY_ID} secret=token:abcdefg", "x" * 50 + "0a" * 12, "api_key=0123456789abcdef0123456789 " * 30]
    rules = [
        (0, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        (1, re.compile("AKIA[A-Z0-9]+"), 0, 20),
        (2, re.compile("[0-9a-f]+"), 0, 24),
    ]
    want = {i: sorted((m.start(), k, m.end()) for k, p, g, n in rules for m in p.finditer(t or "") if len(m[g]) >= n) for i, t in enumerate(texts)}
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["strong"]] for r in found} == want


def test_weak_candidates_need_a_complement(spark):
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY00"
    rows = [(1, f"user: bob {key}"), (2, "user: bob only"), (3, f"user: bob {'. ' * 300}{key}"), (4, f"{key} alone"), (5, f"https://db.example.com/x {key}")]
    found = {r["doc_id"]: [secrets.KINDS[s["kind"]] for s in r["spans"]] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["account", "key"], 2: [], 3: [], 4: [], 5: ["endpoint", "key"]}


def test_long_parts_are_linked_to_what_follows(spark):
    # The key and the address are made up for this test.
    key, url = "aB3" * 84, "https://db.example.com/" + "x/" * 200
    rows = [(1, f"{key} user: bob"), (2, f"{url} {key}"), (3, f"{key} {'. ' * 99}user: bob"), (4, f"{key} {'. ' * 101}user: bob")]
    found = {r["doc_id"]: [secrets.KINDS[s["kind"]] for s in r["spans"]] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["key", "account"], 2: ["endpoint", "key"], 3: ["key", "account"], 4: []}


def test_redaction_leaves_the_rest(spark):
    rows = [(1, f"a {KEY_ID} b", "s"), (2, "plain", "s"), (3, None, "s"), (3, None, "s")]
    out = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r["doc_id"], r["text"]) for r in out.where("text is not null").collect()) == [(1, "a [secret] b"), (2, "plain")]
    assert out.count() == 4


def test_toxicity_learns_marks_and_sees_through_disguise(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(300)]
    rows = [(" ".join(rng.choices(words, k=40) + (["grumblix" + rng.choice("abcd")] * 2 if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:300] + [(None, 0)], "text string, toxic int"))
    scored = toxicity.score_documents(spark.createDataFrame(rows[300:], "text string, toxic int"), model).collect()
    assert all(r["predicted"] == r["toxic"] for r in scored)
    odd = spark.createDataFrame([("you 1d10t",), ("тhe trash can",), ("",), (None,)], "text string")
    scores = [r["score"] for r in toxicity.score_documents(odd, model).collect()]
    assert scores[0] > scores[1] and all(0 <= s <= 1 for s in scores)


def test_longest_site_rule_wins(spark):
    rules = [url_filter.site_rule("org/", "allow"), url_filter.site_rule("a.org/x/1", "block")] + url_filter.label_rules()
    urls = ["http://b.A.org/x/12?q", "https://a.org/x/2", "http://xa.org/x/1", "http://casino.org", "casino.org/", None, "http://my-casino.net/"]
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out}
    assert got[0] == ("b.a.org", "/x/12", "a.org/x/1", "block")
    assert [got[i][2:] for i in (1, 2, 3, 4, 5, 6)] == [("org/", "allow"), ("org/", "allow"), ("casino", "block"), (None, "allow"), (None, "allow"), ("casino", "block")]


def test_mix_meets_capped_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(60)), s) for s, n in (("a", 3), ("b", 200), ("c", 100), (None, 40)) for i in range(n)] + [(9, None, "b")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7))
    out = mixed.toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 3 * out["size"]).all()
    by_source = out.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source["target"].sum() - by_source["size"].sum()) < 1e-6
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-9).all() and ((by_source["taken"] - by_source["target"]).abs() <= 1).all()
    assert mixing.repeat_documents(mixed).select(F.sum(mixing.word_count(F.col("text")))).first()[0] == out["taken"].sum()


def test_packing_places_every_word_once(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 30, 99, 250]))) for i in range(300)] + [(7, "w w"), (None, "w"), (1000, None)]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), lengths=(32, 64, 100), shard_pieces=100).toPandas()
    assert out["size"].sum() == sum(len((t or "").split()) for _, t in rows)
    for _, sequence in out.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"].iloc[1:].to_numpy() == (sequence["offset"] + sequence["size"]).iloc[:-1].to_numpy()).all()
        length, used = sequence["sequence_length"].iloc[0], sequence["size"].sum()
        assert length == min(x for x in (32, 64, 100) if x >= used)


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(7)
    texts = {i: " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(10, 200))) for i in range(0, 400, 3)}
    texts |= {1: "", 4: "é" * 7, 7: texts[0]}
    out = {r["doc_id"]: r for r in imatch.fingerprint_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[after][:half]
        assert out[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert out[0]["fingerprint"] == out[7]["fingerprint"]
    assert sum(r["near_edited"] for r in out.values()) > sum(r["near_next"] for r in out.values())


def test_a_fingerprint_has_72_subset_hashes(spark):
    text = spark.createDataFrame([("some words",)], "text string")
    assert len(text.select(imatch.fingerprint(F.col("text"), [1, 2])).first()[0].split(",")) == 73


def test_draws_follow_the_likelihood_ratio(spark):
    """Of two texts the one with the larger ratio r is drawn first with a chance of r / (1 + r), however long both are."""
    ratios = np.full(64, np.log(3) / 199)  # 100 words and 99 pairs: three times as likely in the target
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, F.lit("w " * 100)).otherwise(F.lit("")).alias("text"))
    draws = [r["draw"] for r in importance.importance_weights(docs, ratios).orderBy("doc_id").collect()]
    first = sum(a > b for a, b in zip(draws[::2], draws[1::2], strict=True)) / 2000
    assert abs(first - 0.75) < 0.04


def test_resampling_prefers_the_target(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["good", "fine", "neat"] if i % 2 else ["junk", "spam", "fine"], k=50))) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = importance.fit_log_ratios(importance.count_grams(docs.where("doc_id % 2 = 1 and doc_id < 60")), importance.count_grams(docs))
    chosen = importance.keep_largest(importance.importance_weights(docs, ratios), 0.4)
    picked = [r["doc_id"] for r in chosen.where("selected").collect()]
    assert len(picked) == round(0.4 * len(rows)) and sum(i % 2 for i in picked) > 0.9 * len(picked)


def test_ordinary_links_are_no_credentials(spark):
    """Made-up addresses with a commit hash, a key inside an address, and one next to an assigned secret."""
    commit, key = "0a1b2c3d4e" * 4, "aB3" * 12
    texts = [f"see https://git.example.com/c/{commit} there", f"https://x.example.com/ {commit}", f"https://x.example.com/{key}", f"secret: hunter22 https://x.example.com/"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [secrets.KINDS[s["kind"]] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: ["hex"], 1: ["hex"], 2: [], 3: ["assign", "endpoint"]}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "see https://git.example.com/c/[secret] there" and clean[2] == texts[2]


def test_links_equal_a_comparison_of_all_parts(spark):
    """Short made-up parts at random places, against every pair of parts."""
    rng = random.Random(21)
    parts = ["user: bob", "aB3" * 11, "https://x.io/a", "secret=abcdef", "0a" * 12, KEY_ID]
    docs = [(i, "".join(f"{rng.choice(parts)} {'. ' * rng.randrange(12)}" for _ in range(rng.randrange(12)))) for i in range(60)]
    role = dict(zip(secrets.KINDS, ("secret", "identity", "hash", "identity", "secret", "place"), strict=True))
    needs = {"account": ("secret", "hash"), "key": ("identity", "place"), "endpoint": ("secret",)}
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    weak = {r["doc_id"]: r["weak"] for r in rows.select("doc_id", secrets.weak_spans(F.col("text")).alias("weak")).collect()}
    for row in secrets.find_secrets(rows, scope=15).collect():
        everything = [(s["start"], secrets.KINDS[s["kind"]], s["end"]) for s in [*row["strong"], *weak[row["doc_id"]]]]
        near = lambda p, q: 0 <= q[0] - p[2] <= 15 or 0 <= p[0] - q[2] <= 15
        want = [p for p in everything if p[1] not in needs or any(role[q[1]] in needs[p[1]] and near(p, q) for q in everything)]
        assert sorted((s["start"], secrets.KINDS[s["kind"]], s["end"]) for s in row["spans"]) == sorted(want)


def test_texts_full_of_secrets_take_time_in_line_with_them(spark):
    """Twenty thousand made-up hashes in one text, and columns named like the operator's own."""
    text = ("0a" * 12 + " x ") * 20_000
    docs = spark.createDataFrame([(1, text, [1], "k"), (2, None, None, None)], "doc_id long, text string, spans array<int>, kept string")
    out = {r["doc_id"]: tuple(r)[1:] for r in secrets.redact_secrets(docs).collect()}
    assert out == {1: ("[secret] x " * 20_000, [1], "k"), 2: (None, None, None)}


def test_documents_fall_into_ranges_by_id(spark):
    rng = random.Random(4)
    ids = [None, *rng.sample(range(-(10**12), 10**12), 500)]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    for ranges in (1, 2, 7, 64):
        starts = imatch.range_starts(rows, ranges)
        assert len(starts) < ranges and starts == sorted(set(starts) & set(ids[1:]))
        found = rows.select("doc_id", imatch._range_of(F.col("doc_id"), starts).alias("at")).collect()
        assert all(r["at"] == (0 if r["doc_id"] is None else bisect.bisect_right(starts, r["doc_id"])) for r in found)
