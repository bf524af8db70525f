"""I-Match fingerprints: hashes of the informative words of a text, by random lexicon subsets.

Words that are neither too common nor too rare form the lexicon. A text's distinct lexicon
words are sorted and hashed once for each of several random subsets of the lexicon, so an edit
changes the hashes of those subsets only whose words it touches. Subsets of several sizes serve
short and long texts alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.sizing import work_folder
from .mixing import WORD

LOW_SHARE, HIGH_SHARE = 0.004, 0.1  # shares of all documents between which a lexicon word occurs
SUBSETS = 24  # subsets of each size
PARTS = (32, 128, 1024)  # a subset holds one in so many lexicon words


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, A to Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD), 0)
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def fit_lexicon(docs: DataFrame, text_col: str = "text", low: float = LOW_SHARE, high: float = HIGH_SHARE) -> list[int]:
    """Hashes of the words that between ``low`` and ``high`` of all documents hold.

    All documents are counted. The lexicon has at most ``1 / low`` times as many words as a
    document has distinct ones on average, however large the corpus is.
    """
    total = docs.count()
    counts = docs.select(F.explode(_terms(F.coalesce(text_col, F.lit("")))).alias("term")).groupBy("term").count()
    least = max(2, round(low * total))
    return sorted(r["term"] for r in counts.where(F.col("count").between(least, max(least, int(high * total)))).select("term").collect())


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _short_hash(terms: Column, digits: int = 4) -> Column:
    """Few digits do for one of many subsets: a chance match moves the likeness of two texts little."""
    return F.when(F.size(terms) > 0, F.substring(F.lpad(F.lower(F.hex(F.xxhash64(terms))), 16, "0"), 1, digits)).otherwise(F.lit("-"))


def _subset_hashes(terms: Column, level: int) -> Column:
    """Hashes of the terms in each subset of one size; a term is in one subset of it at most."""
    place = lambda t: F.pmod(F.shiftright(t, 8 + 12 * level), F.lit(PARTS[level]))
    held = F.filter(terms, lambda t: place(t) < SUBSETS)
    return _bound(held, lambda own: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: _bound(F.filter(own, lambda t: place(t) == k), lambda t: _short_hash(t))))


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """Comma-joined hashes, one for each subset; ``-`` where a text has no word of the subset.

    The last one covers the whole lexicon, or all words of a text without any lexicon word.
    """
    slots: list[list[int]] = [[] for _ in range(max(16, 2 * len(lexicon)))]
    for term in lexicon:
        slots[term % len(slots)].append(term)
    filed = F.from_json(F.lit(str(slots)), "array<array<bigint>>")
    in_lexicon = lambda t: F.array_contains(F.get(filed, F.pmod(t, F.lit(len(slots))).cast("int")), t)

    def hashes(everything: Column, known: Column) -> Column:
        subsets = F.concat(*[_subset_hashes(known, k) for k in range(len(PARTS))], F.array(_short_hash(known, 16)))
        bare = F.concat(F.array_repeat(F.lit("-"), SUBSETS * len(PARTS)), F.array(_short_hash(F.sort_array(everything), 16)))
        return F.array_join(F.when(F.size(known) > 0, subsets).otherwise(bare), ",")

    return _bound(_terms(text), lambda everything: _bound(F.sort_array(F.filter(everything, in_lexicon)), lambda known: hashes(everything, known)))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that either text has words of, from 0 to 1.

    Texts without such a subset are alike (1) if their last hashes are equal, else not (0).
    """
    pairs = F.arrays_zip(F.split(one, ",").alias("a"), F.split(other, ",").alias("b"))
    subsets = F.filter(F.slice(pairs, 1, SUBSETS * len(PARTS)), lambda p: (p["a"] != "-") | (p["b"] != "-"))
    equal = F.size(F.filter(subsets, lambda p: p["a"] == p["b"]))
    return F.when(one == other, F.lit(1.0)).when(F.size(subsets) > 0, equal / F.size(subsets)).otherwise(F.lit(0.0))


def range_starts(rows: DataFrame, ranges: int) -> list[int]:
    """The smallest ``doc_id`` of each of about ``ranges`` ranges of equal size, without the first one's.

    Only ids are dealt out, and each task returns one number.
    """
    dealt = rows.select("doc_id").where("doc_id is not null").repartitionByRange(ranges, "doc_id")
    starts = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.min("doc_id").alias("start"))
    return sorted(r["start"] for r in starts.collect())[1:]


def _range_of(value: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are not above ``value`` (none for NULL), by halving steps."""
    sorted_starts = F.from_json(F.lit(str(starts)), "array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))), F.lit(0))
    onward = lambda at, step: (step > 0) & (F.get(sorted_starts, at + step - 1) <= value)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(onward(at, step), at + step).otherwise(at))


def with_next(rows: DataFrame, text: str, derived: dict[str, Column]) -> DataFrame:
    """Add the ``derived`` columns and ``next``, a struct of them and the text of the next document.

    After the last document comes the first one. Rows without an id come first, and rows with the
    same id are ordered by their text's hash. Ids are cut into ranges of about equal size,
    so rows are shuffled once and a task orders some ranges only.
    """
    columns = [text, *derived]
    edges = range_starts(rows, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = rows.withColumn("_range", _range_of(F.col("doc_id"), edges)).withColumn("_hash", F.xxhash64(text))

    # Of each range the first document, which follows the last one of the range before it.
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "_hash")).alias("first")
    firsts = placed.groupBy("_range").agg(first).checkpoint()
    last_range = firsts.agg(F.max("_range")).first()[0]
    before = F.coalesce(F.lag("_range").over(Window.orderBy("_range")), F.lit(last_range)).alias("_before")
    openings = placed.join(
        F.broadcast(firsts.select(F.col("first.doc_id").alias("_id"), F.col("first._hash").alias("_of"), before)),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_of")),
    ).withColumns(derived).groupBy("_before").agg(F.first(F.struct(*columns)).alias("_opening"))
    following = placed.withColumns(derived).withColumn("next", F.lead(F.struct(*columns)).over(Window.partitionBy("_range").orderBy(F.col("doc_id").asc_nulls_first(), "_hash")))
    joined = following.join(openings, following["_range"] == openings["_before"], "left").withColumn("next", F.coalesce("next", "_opening"))
    return joined.select(*rows.columns, *derived, "next")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and again with its second half taken from the next document.

    The edit replaces the last ``n_chars div 2`` code points by the first as many (or all) of the
    next text. NULL texts are empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness of the text's
    fingerprint to the edited one and to the next document's.
    """
    work_folder(docs.sparkSession, "fingerprints")  # ensures a reliable checkpoint folder
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lexicon = fit_lexicon(rows)
    pairs = with_next(rows, "text", {"fingerprint": fingerprint(F.col("text"), lexicon)})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    printed = pairs.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited"), lexicon))
    return printed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )
