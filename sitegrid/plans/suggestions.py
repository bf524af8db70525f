"""Suggest accepted sites for addresses that were rejected, most likely because of a typing error.

Two texts are at most two edits apart only if deleting up to two characters from each can make them
equal. All such shortened texts are an index: only addresses that share one are compared. Their number
grows with the square of the length, so long sites are found by their thirds instead: two edits leave
one third as it is, moved by two places at most.

All accepted sites share long fixed parts. Only what lies between these is shortened, and by fewer characters
if a fixed part has errors of its own.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, PageLayout
from ..sources.sites import accepted_sites, load_sites
from .sizing import broadcast_if_small, work_folder

MOST_EDITS = 2
LONG_SITE = 120  # characters from which on sites are found by their thirds


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _shortened(text: Column, edits: Column) -> Column:
    """Hashes of ``text`` with none, one and two characters deleted, but no more than ``edits``."""
    places = F.sequence(F.lit(1), F.length(text))
    one = F.transform(F.filter(places, lambda i: (edits > 0) & (i <= F.length(text))), lambda i: F.xxhash64(_without(text, i)))
    # The second character deleted is never before the first.
    two = F.flatten(F.transform(F.filter(places, lambda i: (edits > 1) & (i < F.length(text))), lambda i: F.transform(F.sequence(i, F.length(text) - 1), lambda j: F.xxhash64(_without(_without(text, i), j)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), one, two))


def _third(text: Column, length: Column, part: Column, moved: Column) -> Column:
    """Key of one third of a site of ``length`` characters, looked for ``moved`` places further on in ``text``."""
    size = F.floor(length / 3).cast("int")
    return F.xxhash64(length, part, F.substring(text, part * size + 1 + moved, size))


def _thirds(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda part: _third(text, F.length(text), part, F.lit(0)))


def _possible_thirds(text: Column) -> Column:
    """Keys of all thirds that sites of about this length may share with ``text``."""
    shifts = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    of_part = lambda length, part: F.transform(F.filter(shifts, lambda moved: (part > 0) | (moved >= 0)), lambda moved: _third(text, length, part, moved))
    of_length = lambda more: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda part: of_part(F.length(text) + more, part)))
    return F.array_distinct(F.flatten(F.transform(shifts, of_length)))


def fixed_parts(pattern: str) -> tuple[str, ...]:
    """What every site that fits ``pattern`` has before each of its free parts; nothing if the pattern has other constructs."""
    *parts, last = re.split(r"\[[^]]*\]\+", pattern.removeprefix(r"\A").removesuffix(r"\z"))
    if any(re.search(r"(?<!\\)[][(){}*+?|^$.]|\\\w", part) for part in (*parts, last)):
        return ()
    return tuple(re.sub(r"\\(.)", r"\1", part) for part in parts)


def _free_parts(texts: DataFrame, column: str, fixed: tuple[str, ...], edits: int) -> DataFrame:
    """``column, free, edits``: each text without its fixed parts, in every way that takes at most ``edits`` edits, and the edits left."""
    spark = texts.sparkSession
    # Texts are small but have hundreds of keys each, so they are spread by number and not by size.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = texts.repartition(tasks, column)
    read = texts.select(column, F.lit("").alias("free"), F.col(column).alias("rest"), F.lit(edits).alias("edits"))
    for i, part in enumerate(fixed):
        begins = F.sequence(F.lit(0), F.length("rest")) if i else F.array(F.lit(0))
        sizes = F.sequence(F.lit(max(0, len(part) - edits)), F.lit(len(part) + edits))
        cost = lambda begin, size: F.levenshtein(F.substring("rest", begin + 1, size), F.lit(part), edits)
        places = F.flatten(F.transform(begins, lambda begin: F.transform(sizes, lambda size: F.struct(begin.alias("begin"), size.alias("size"), cost(begin, size).alias("cost")))))
        read = read.withColumn("at", F.explode(F.filter(places, lambda at: at["cost"].between(0, F.col("edits"))))).select(
            column, F.concat("free", F.substring("rest", F.lit(1), F.col("at.begin")), F.lit("\n" if i else "")).alias("free"),
            F.substring("rest", F.col("at.begin") + F.col("at.size") + 1, F.length("rest")).alias("rest"), (F.col("edits") - F.col("at.cost")).alias("edits"),
        )
    return read.groupBy(column, F.concat("free", "rest").alias("free")).agg(F.max("edits").alias("edits"))


def near_texts(texts: DataFrame, known: DataFrame, fixed: tuple[str, ...] = ()) -> DataFrame:
    """All pairs ``text, known, distance`` at most two edits apart, of two tables with one column of distinct texts each.

    ``fixed`` are parts that all ``known`` texts hold in this order, the first one at their start.
    """
    texts, known = _free_parts(texts, "text", fixed, MOST_EDITS), _free_parts(known, "known", fixed, 0)
    free, size = F.col("free"), F.length("free")
    short = texts.where(size <= LONG_SITE + MOST_EDITS).select("text", F.explode(_shortened(free, F.col("edits"))).alias("key"))
    long = texts.where(size > LONG_SITE - MOST_EDITS).select("text", F.explode(_possible_thirds(free)).alias("key"))
    index = known.where(size <= LONG_SITE).select("known", F.explode(_shortened(free, F.lit(MOST_EDITS))).alias("key"))
    long_index = known.where(size > LONG_SITE).select("known", F.explode(_thirds(free)).alias("key"))
    # Spark takes the keys for as small as the texts that they come from, and would send them all to every task.
    met = short.join(index.hint("merge"), "key").select("text", "known").union(long.join(long_index.hint("merge"), "key").select("text", "known")).distinct()
    return met.withColumn("distance", F.levenshtein("text", "known")).where(F.col("distance") <= MOST_EDITS)


def suggest_intended_sites(site_inputs: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Accepted sites at most two edits away from each rejected address; upper and lower case count as equal.

    Addresses of pages below a site are compared by their first five slashes. ``nearest`` marks the sites that no other
    site beats. Addresses without such a site, and NULL, have no row.
    """
    work_folder(site_inputs.sparkSession, "suggestions")  # ensures a reliable checkpoint folder
    folded = lambda c: F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    rejected = load_sites(site_inputs, layout).where("not accepted and site_url is not null")
    front = F.substring_index("site_url", "/", 5)
    rejected = rejected.select("input_id", "raw_url", folded(F.when(front == F.col("site_url"), front).otherwise(F.concat(front, F.lit("/")))).alias("text"))
    sites = accepted_sites(site_inputs, layout).select(F.col("site_url").alias("suggested_site"), folded(F.col("site_url")).alias("known"))
    fixed = tuple(part.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for part in fixed_parts(layout.site_pattern))
    found = near_texts(rejected.select("text").distinct(), sites.select("known").distinct(), fixed).checkpoint()
    least = found.groupBy("text").agg(F.min("distance").alias("least"))
    suggested = found.join(least, "text").join(sites, "known").select("text", "suggested_site", "distance", (F.col("distance") == F.col("least")).alias("nearest"))
    return rejected.join(broadcast_if_small(suggested), "text").select("input_id", "raw_url", "suggested_site", "distance", "nearest")
