"""Relational building blocks: projection, filters, sorts, joins, geometric mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str | Column, **computed: Column) -> DataFrame:
    """Select columns and add computed ones, e.g. ``age_x10=F.col("age") * 10``."""
    return df.select(*cols, *[expr.alias(name) for name, expr in computed.items()])


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows where ``condition`` is true (null counts as false)."""
    return df.where(condition)


def sort_by_keys(df: DataFrame, *keys: Column) -> DataFrame:
    """Global sort on several keys with their own directions and null order."""
    return df.orderBy(*keys)


def sort_people(people: DataFrame) -> DataFrame:
    """Score descending (nulls last), then age ascending (nulls first)."""
    return sort_by_keys(people, F.desc_nulls_last("fv"), F.asc_nulls_first("age"))


def inner_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Equi-join; duplicate keys multiply and null keys match nothing."""
    return left.join(right, left[left_on] == right[right_on], "inner")


def left_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Equi-join keeping unmatched left rows, padded with nulls."""
    return left.join(right, left[left_on] == right[right_on], "left")


JOIN_HINTS = {"broadcast": "broadcast", "sort-merge": "merge", "merge": "merge",
              "shuffle-hash": "shuffle_hash", "shuffle_hash": "shuffle_hash"}


def hinted_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                strategy: str = "sort-merge", how: str = "inner") -> DataFrame:
    """Equi-join with the physical strategy chosen by the caller.

    ``broadcast`` ships ``right`` to every task and should only be chosen for a
    side of known small size; ``sort-merge`` shuffles both sides on the key.
    """
    hint = JOIN_HINTS[strategy]
    return left.join(right.hint(hint), left[left_on] == right[right_on], how)


def geometric_mean(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "geomean") -> DataFrame:
    """Geometric mean of ``col`` from built-in partial aggregates.

    Nulls are ignored. Any zero gives 0; otherwise ``exp(mean(ln|x|))``, which
    stays finite where the product would overflow, when an even number of
    values are negative; an odd number of negatives, or no values, gives null.
    Counts and log sums combine map-side, so large or skewed groups are fine.
    """
    x = F.col(col).cast("double")
    aggs = [F.count(x).alias("_n"), F.count_if(x == 0).alias("_zeros"),
            F.count_if(x < 0).alias("_neg"),
            F.avg(F.when(x != 0, F.ln(F.abs(x)))).alias("_mean_log")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    value = (F.when(F.col("_n") == 0, F.lit(None))
             .when(F.col("_zeros") > 0, F.lit(0.0))
             .when(F.col("_neg") % 2 == 1, F.lit(None))
             .otherwise(F.exp("_mean_log")))
    return grouped.select(*by, value.cast("double").alias(out))


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views under their keyword names and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
