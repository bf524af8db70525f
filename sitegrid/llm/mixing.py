"""Mix sources to target weights, repeating scarce sources up to a number of epochs.

Targets come from capped water-filling. A source's share is then drawn in whole documents:
every document is taken as often as its source can be repeated in full, and a seeded draw
fills the fractional repetition. The last document drawn gives only its first words, so a
source meets its target exactly even if it holds a few long documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordering import number_rows
from ..plans.sizing import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 12  # a source's draw is cut to one of 4,096 ranges before documents are ordered


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Add ``weight``: the pattern's values in turn, by source in code point order, NULL last."""
    ordered = number_rows(sources.withColumn("_unnamed", F.col("source").isNull()), [], ["_unnamed", "source"], "_place")
    values = F.array(*[F.lit(float(w)) for w in pattern])
    return ordered.withColumn("weight", F.get(values, (F.col("_place") - 1) % len(pattern))).drop("_unnamed", "_place")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target``: shares of the total size by ``weight``, none above ``max_epochs`` sizes.

    What a capped source leaves is shared among the others by weight, again and again until
    no source is above its cap. ``sources`` has one row for each source, with ``source_size``.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    while weight:
        new_level = total / weight
        if new_level <= level:
            break
        level = new_level
        capped = F.col("weight") * level >= cap
        left, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        total = left
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3.0,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add to every document ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts the words that the mix takes from the document, repetitions included; it
    is at most ``max_epochs`` times ``size``. ``weights`` are dealt to the sources in turn, in
    code point order with NULL last. NULL, empty and blank texts have size 0 and are never
    taken. The draw depends on the seed, id and text alone, so reruns agree; repeated rows are
    drawn side by side. Input columns with the names of added columns are replaced.
    """
    added = ["size", "source_size", "target", "taken"]
    sized = docs.drop(*added).withColumn("size", word_count(F.col(text_col)))
    sized = sized.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
    sized = sized.withColumn("_range", F.shiftrightunsigned("_draw", 64 - _DRAW_BITS))
    ranges = sized.groupBy(F.col(source_col).alias("source"), "_range").agg(F.sum("size").alias("words")).checkpoint()
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = fill_targets(repeating_weights(sources, weights).checkpoint(), max_epochs)
    targets = targets.withColumn("_times", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    targets = targets.withColumn("_part", F.round(F.col("target") - F.col("_times") * F.col("source_size")).cast("long"))

    # The range of the draw in which a source's fractional repetition ends, one for each source.
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("_range"))
    reached = ranges.withColumn("_before", up_to - F.col("words")).withColumnRenamed("source", "_source")
    ends = targets.join(reached, targets["source"].eqNullSafe(reached["_source"]) & F.col("_part").between(F.col("_before") + 1, F.col("_before") + F.col("words")), "left")
    plan = ends.select(
        F.col("source").alias("_of"), "source_size", "target", "_times", "_part", F.coalesce("_range", F.lit(-1)).alias("_end"), F.coalesce("_before", F.lit(0)).alias("_before")
    )
    planned = sized.join(broadcast_if_small(plan.checkpoint()), sized[source_col].eqNullSafe(F.col("_of")))
    clear = planned.where("_range != _end").withColumn("_extra", F.when(F.col("_range") < F.col("_end"), F.col("size")).otherwise(F.lit(0)))
    order = Window.partitionBy("_of").orderBy("_draw").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("_part") - F.col("_before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    last = planned.where("_range = _end").withColumn("_extra", F.greatest(F.lit(0), F.least(F.col("size"), room)))
    return (
        clear.unionByName(last)
        .withColumn("taken", (F.col("_times") * F.col("size") + F.col("_extra")).cast("long"))
        .drop("_draw", "_range", "_of", "_times", "_part", "_end", "_before", "_extra")
    )


def repeat_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """Write out the mix: each document as many times as taken, the last time perhaps cut.

    A cut copy holds the first words only, separated by single spaces. Documents of which
    nothing is taken are left out.
    """
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    copies = mixed.where("taken > 0").withColumn("_copy", F.explode(F.expr("sequence(1, ceil(taken / size))")))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(f"({WORD})"), 1), 1, left.cast("int")), " ")
    return copies.withColumn(text_col, F.when(left < F.col("size"), first_words).otherwise(F.col(text_col))).select(*columns)


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix written out, with all columns of ``docs``, whatever these are called."""
    used = dict.fromkeys([id_col, text_col, source_col])
    others = F.struct(F.lit(None).alias("_"), *(c for c in docs.columns if c not in used))
    mixed = mix_sources(docs.select(*used, others.alias("_others")), id_col=id_col, text_col=text_col, source_col=source_col, **options)
    repeated = repeat_documents(mixed, text_col)
    return repeated.select(*(F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns))
