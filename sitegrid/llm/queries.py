"""Ready-to-run jobs of this subpackage: each takes a SparkSession and the folder of tables.

The folder holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as ``{name}.parquet``.
Every job works on whole tables and whole texts and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, embeddings, imatch, importance, minhash, mixing, packing, passages, resampling, secrets, toxicity, url_filter

#: Sections of sites that are allowed or blocked whatever their host is called.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
MAX_TARGET_TEXTS = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with a label outside the held-out quarter, about ``most`` of them at most.

    Which ones stay is settled by a hash of the id on the narrow table of labels, so only a
    bounded list of ids is sent to the tasks that read texts.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", label).dropDuplicates(["doc_id"])
    share = most / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, share)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    rules = [url_filter.site_rule(site, verdict) for site, verdict in SITE_RULES.items()] + url_filter.label_rules()
    judged = url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    of_site = F.when(F.col("category") == "site", F.col("rule"))
    return judged.select("page_id", "host", "path", of_site.alias("rule"), "verdict", "category", F.col("rule").alias("matched"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out all documents in training sequences of several lengths, counted in words."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model learned from labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fitted_toxicity(docs, _table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model learned from the labels outside the held-out quarter."""
    return toxicity.fit_toxicity(labelled_documents(docs, labels, "toxic", toxicity.MAX_LABELLED))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(_count_kind(place).alias(f"n_{name}") for place, name in enumerate(secrets.KINDS[:3])),
        F.sha2(secrets.span_list(F.col("strong")), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"),
    )


def _count_kind(place: int) -> Column:
    return F.size(F.filter("strong", lambda s: s["kind"] == place)).cast("long")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def resample_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by how much it reads like well-made ones, and draw half of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where("quality = 1")
    target = labelled_documents(docs, labels, "quality", MAX_TARGET_TEXTS)
    ratios = importance.fit_log_ratios(importance.count_grams(target), importance.count_grams(docs))
    return importance.keep_largest(importance.importance_weights(docs, ratios), 0.5)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50 words and more that an earlier document holds too."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it."""
    return imatch.fingerprint_edits(_table(spark, folder, "documents"))


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Take words from every source up to its weighted target."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def group_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings with a cosine of 0.95 and more."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def round_trip_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with a byte-pair vocabulary and decode it again.

    ``tokenizer`` is the vocabulary's JSON file, by default the one in the folder TOKENIZER_DIR.
    """
    definition = bpe.tokenizer_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode, decode = bpe.encoder(spark, definition), bpe.decoder(spark, definition)
    encoded = _table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.id_digest(F.col("ids")).alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256")
    )


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts first."""
    drawn = resampling.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
