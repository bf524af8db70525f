"""Access clean-ups: as few groups as possible that still give users what they reach now.

Finding the fewest groups is a set cover. Groups that alone give a category are kept first, which
settles most users; then each round keeps, for every user at once, the group that adds most. A user's
groups stay rows that are aggregated, so a user in very many groups does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import work_folder

USER = ["site_url", "user_uid"]


def _cover(grants: DataFrame) -> DataFrame:
    """``site_url, user_uid, group_uid`` of groups that together give each user all categories in ``grants``."""
    only = grants.groupBy(*USER, "category_uid").agg(F.count(F.lit(1)).alias("n"), F.min("group_uid").alias("group_uid"))
    chosen = only.where("n = 1").select(*USER, "group_uid").distinct().checkpoint()
    kept, left = chosen, grants
    while True:
        covered = left.join(chosen, [*USER, "group_uid"], "left_semi").select(*USER, "category_uid").distinct()
        left = left.join(covered, [*USER, "category_uid"], "left_anti").checkpoint()
        if left.isEmpty():
            return kept
        gains = left.groupBy(*USER, "group_uid").agg(F.count(F.lit(1)).alias("gain"))
        chosen = gains.groupBy(*USER).agg(F.min(F.struct(-F.col("gain"), "group_uid")).alias("best")).select(*USER, "best.group_uid").checkpoint()
        kept = kept.union(chosen)


def _without_spare(grants: DataFrame) -> DataFrame:
    """Drop groups, one for each user at a time, until every group left alone gives some category."""
    while True:
        givers = grants.groupBy(*USER, "category_uid").agg(F.count(F.lit(1)).alias("n"))
        spare = grants.join(givers, [*USER, "category_uid"]).groupBy(*USER, "group_uid").agg(F.min("n").alias("n")).where("n > 1")
        spare = spare.groupBy(*USER).agg(F.min("group_uid").alias("group_uid")).checkpoint()
        if spare.isEmpty():
            return grants
        grants = grants.join(spare, [*USER, "group_uid"], "left_anti").checkpoint()


def fewest_groups_per_user(access: DataFrame) -> DataFrame:
    """For each user of ``access`` (rows of ``user_category_access``) groups that keep all categories.

    None of ``kept_groups`` can be left out, and there are at most 1 + ln m times as many as needed, where m is the most
    categories that one group gives the user. Of equally good groups the one with the smallest uid is kept.
    """
    work_folder(access.sparkSession, "cleanups")  # ensures a reliable checkpoint folder
    grants = access.select(*USER, "category_uid", F.explode("via_groups").alias("group_uid")).checkpoint()
    kept = _without_spare(grants.join(_cover(grants), [*USER, "group_uid"], "left_semi").checkpoint())
    now = grants.groupBy(*USER).agg(F.count_distinct("category_uid").alias("n_categories"))
    groups = grants.select(*USER, "group_uid").distinct().groupBy(*USER).agg(F.count(F.lit(1)).alias("n_groups"))
    lists = kept.groupBy(*USER).agg(F.sort_array(F.collect_set("group_uid")).alias("kept_groups"))
    return now.join(groups, USER).join(lists, USER).select(*USER, "n_categories", "n_groups", "kept_groups")
