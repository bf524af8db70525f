"""Spans of time: those that overlap, and what several of them cover together.

A span has ``held_from`` (included) and ``held_to`` (not included; NULL means for ever). Spans without
length are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import running_sum
from .sizing import work_folder

_DAY_US = 86_400_000_000


def _lasting(spans: DataFrame) -> DataFrame:
    return spans.where("held_to IS NULL OR held_to > held_from")


def covered_spans(spans: DataFrame, keys: Sequence[str], least: int = 1) -> DataFrame:
    """The longest unbroken spans in which at least ``least`` spans of a key hold at once.

    Each start counts one up and each end one down; the running count of a key is kept in
    ranges of time, so a key with very many spans is spread over tasks.
    """
    work_folder(spans.sparkSession, "spans")  # ensures a reliable checkpoint folder: each step below reads its rows twice
    starts = _lasting(spans).select(*keys, F.col("held_from").alias("at"), F.lit(1).alias("change"))
    stops = _lasting(spans).where("held_to IS NOT NULL").select(*keys, F.col("held_to").alias("at"), F.lit(-1).alias("change"))
    changes = starts.unionByName(stops).groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change <> 0").checkpoint()
    counted = running_sum(changes, keys, ["at"], "change", "_now").withColumn("_before", F.col("_now") - F.col("change"))
    begins = (F.col("_now") >= least) & (F.col("_before") < least)
    ends = (F.col("_now") < least) & (F.col("_before") >= least)
    edges = counted.where(begins | ends).select(*keys, "at", begins.cast("int").alias("_begins")).checkpoint()
    numbered = running_sum(edges, keys, ["at"], "_begins", "_span")
    return numbered.groupBy(*keys, "_span").agg(
        F.min(F.when(F.col("_begins") == 1, F.col("at"))).alias("held_from"), F.max(F.when(F.col("_begins") == 0, F.col("at"))).alias("held_to")
    ).drop("_span")


def overlapping_spans(left: DataFrame, right: DataFrame, keys: Sequence[str], cell_days: int = 7) -> DataFrame:
    """Rows of both tables with equal ``keys`` whose spans overlap, with the span they share.

    Time is cut into cells of ``cell_days``. Two spans meet in the cell where the later one starts and
    nowhere else, so a key with a long history is compared cell by cell and no pair comes twice.
    Apart from the keys and the span the tables must not have columns of the same name.
    """
    cell = lambda at: F.floor(F.unix_micros(at) / (cell_days * _DAY_US))
    starts = left.select("held_from").unionByName(right.select("held_from"))
    last = starts.agg(F.max(cell(F.col("held_from")))).first()[0] or 0

    def in_cells(spans: DataFrame, side: str) -> DataFrame:
        until = F.least(F.coalesce(cell(F.col("held_to")), F.lit(last)), F.lit(last))
        cells = F.sequence(cell(F.col("held_from")), until)
        return _lasting(spans).withColumn("_cell", F.explode(cells)).withColumnsRenamed({"held_from": f"_{side}_from", "held_to": f"_{side}_to"})

    start, end = F.greatest("_left_from", "_right_from"), F.least("_left_to", "_right_to")  # least() passes over NULL
    met = in_cells(left, "left").join(in_cells(right, "right"), [*keys, "_cell"]).withColumns({"held_from": start, "held_to": end})
    shared = (F.col("_cell") == cell(F.col("held_from"))) & (F.col("held_to").isNull() | (F.col("held_to") > F.col("held_from")))
    return met.where(shared).drop("_cell", "_left_from", "_left_to", "_right_from", "_right_to")
