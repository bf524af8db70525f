"""The whole pipeline over small made-up corpora."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like those that the operators add on their way.
CLASHES = ("score", "predicted", "size", "taken", "_row", "_text_hash", "_spans", "kept", "row", "key")


def _folder(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _corpus(spark):
    """Clean texts, copies of one of them, toxic ones with an invented insult, a made-up secret, a very long text and odd rows."""
    rng = random.Random(31)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(120)}
    toxic = {i: f"{texts[i]} grumblix you grumblix" for i in range(0, 120, 6)}
    texts |= toxic | {200: texts[1], 201: f"{texts[1]} more", 300: f"{texts[2]} password: hunter22", 400: " ".join(rng.choices(words, k=120_000)), 500: None, 501: ""}
    rows = [(i, text, "en", "abc"[i % 3], len(text or "")) for i, text in texts.items()]
    return rows, toxic, [(i, 1, int(i in toxic)) for i in range(120)]


def test_each_stage_does_its_part_and_keeps_all_columns(spark):
    rows, toxic, labels = _corpus(spark)
    docs = spark.createDataFrame(rows, DOCS).select("*", *(F.lit("own").alias(c) for c in CLASHES))
    folder, seen = _folder(spark, docs, labels), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), *CLASHES]
        assert docs.where(" or ".join(f"{c} <> 'own'" for c in CLASHES)).count() == 0
        assert docs.where("n_chars <> length(text)").count() == 0
        seen[name] = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    everything = {r[0] for r in rows}
    assert set(seen["toxicity"]) == everything - set(toxic)
    assert set(seen["near duplicates"]) == set(seen["toxicity"]) - {200, 201, 300}  # 300 is text 2 and a secret
    assert all("password" not in (text or "") for text in seen["secrets"].values())
    assert seen["secrets"].keys() == seen["near duplicates"].keys() and seen["source mix"].keys() <= seen["secrets"].keys()


def test_packed_sequences_hold_the_mix(spark):
    rows, _, labels = _corpus(spark)
    packed = corpus_pipeline.run(spark, _folder(spark, spark.createDataFrame(rows, DOCS), labels))
    assert packed.agg(F.sum("size")).first()[0] > 100_000 and packed.where("offset + size > sequence_length").count() == 0


def test_empty_tables_give_an_empty_result(spark):
    assert corpus_pipeline.run(spark, _folder(spark, spark.createDataFrame([], DOCS), [])).count() == 0


def test_exceptions_end_with_their_last_word():
    from sitegrid.llm.toxicity import ToxicityModel

    weight = lambda text: ToxicityModel().features([text])[0][1]
    assert weight("you are trash cannot stand you") == weight("you are trash and stand you") > weight("the trash can is full") == 0
