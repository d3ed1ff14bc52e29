"""Counts and rankings of items within groups (teachers within subjects).

Group and item column names are parameters: ``subject`` and ``teacher`` are one
use of ``group`` and ``item``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_item_counts(pairs: DataFrame, group: str = "subject", item: str = "teacher") -> DataFrame:
    """``(group, item, counts)`` over rows where both are present."""
    kept = pairs.where(F.col(group).isNotNull() & F.col(item).isNotNull())
    return kept.groupBy(group, item).agg(F.count(F.lit(1)).alias("counts"))


def item_popularity(pairs: DataFrame, group: str = "subject", item: str = "teacher",
                    ascending: bool = True) -> DataFrame:
    """``(item, counts)`` over all groups, least counted first by default."""
    kept = pairs.where(F.col(group).isNotNull() & F.col(item).isNotNull())
    counts = kept.groupBy(item).agg(F.count(F.lit(1)).alias("counts"))
    return sort_by_measure(counts, "counts", ascending=ascending, tie=item)


def sort_by_measure(df: DataFrame, col: str, ascending: bool = True, tie: str | None = None) -> DataFrame:
    """Globally sort on one value (a range-partitioned sort, no single task)."""
    order = [F.asc(col) if ascending else F.desc(col)]
    if tie:
        order.append(F.asc(tie))
    return df.orderBy(*order)


def distinct_keys(df: DataFrame, *cols: str, drop_nulls: bool = True) -> DataFrame:
    """Distinct values of ``cols``."""
    out = df.select(*cols)
    if drop_nulls:
        out = out.dropna(how="any", subset=list(cols))
    return out.distinct()


def rank_in_group(counts: DataFrame, n: int, group: str = "subject", item: str = "teacher",
                  measure: str = "counts", rank_col: str = "sub_rk") -> DataFrame:
    """Number items within each group by ``measure`` descending, then item; keep ``n``.

    Spark turns the filter on ``row_number`` into a group limit applied before
    the shuffle, so a large group costs ``n`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(item))
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_per_group(counts: DataFrame, n: int, group: str = "subject", item: str = "teacher",
                    measure: str = "counts") -> DataFrame:
    """The flat top-``n`` rows of every group, without the rank column."""
    return rank_in_group(counts, n, group, item, measure).drop("sub_rk")


def top_n_for_groups(counts: DataFrame, groups: Sequence[str], n: int, group: str = "subject",
                     item: str = "teacher", measure: str = "counts") -> DataFrame:
    """Top ``n`` items for the listed groups only; an empty list keeps nothing."""
    chosen = counts.where(F.col(group).isin(list(groups))) if groups else counts.limit(0)
    return top_n_per_group(chosen, n, group, item, measure)


def top_n_lists(counts: DataFrame, n: int, group: str = "subject", item: str = "teacher",
                measure: str = "counts", list_col: str = "top") -> DataFrame:
    """One row per group with its ordered top-``n`` ``(item, measure)`` list.

    Each list holds at most ``n`` entries, so no group can grow large here.
    """
    ranked = rank_in_group(counts, n, group, item, measure)
    entry = F.struct(F.col("sub_rk").alias("rk"), F.col(item), F.col(measure))
    collected = ranked.groupBy(group).agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    return collected.select(group, F.transform("_l", lambda e: F.struct(
        e[item].alias(item), e[measure].alias(measure))).alias(list_col))


def dense_rank_winners(winners: DataFrame, measure: str = "counts", rank_col: str = "g_rk") -> DataFrame:
    """Dense rank of ``measure`` descending across the already-cut winners.

    Equal values share a rank and ranks have no gaps. The rank is read from the
    table of distinct measure values (one row per value, at most about
    sqrt(2 x total) rows), so no window ever orders all winners in one task,
    however many groups there are.
    """
    values = winners.select(measure).distinct()
    ordered = Window.orderBy(F.desc(measure))
    ranks = values.select(measure, F.row_number().over(ordered).cast("int").alias(rank_col))
    return winners.join(ranks, measure, "left").select(*winners.columns, rank_col)


def global_rank(counts: DataFrame, kept: DataFrame, measure: str = "counts",
                rank_col: str = "g_rk") -> DataFrame:
    """Rank (with gaps) of each ``kept`` row's ``measure`` among all ``counts`` rows.

    The rank is one plus the number of rows with a strictly larger measure. It
    is computed from the histogram of measure values: one row per distinct
    value, which has at most about sqrt(2 x total) rows, so the ordered window
    over it stays small however many rows are ranked.
    """
    hist = counts.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(measure, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    return kept.join(ranks, measure, "left")


def global_rank_winners(counts: DataFrame, n: int, group: str = "subject", item: str = "teacher",
                        measure: str = "counts") -> DataFrame:
    """Per-group top ``n`` with their rank among all pairs, computed before the cut."""
    kept = rank_in_group(counts, n, group, item, measure)
    return global_rank(counts, kept, measure).select(group, item, measure, "sub_rk", "g_rk")
