"""Word statistics over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import split_words


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row ``(line_id, pos, word)`` per token; see :func:`split_words`."""
    return lines.select(F.col(id_col).alias("line_id"), *keep,
                        F.posexplode(split_words(value_col)).alias("pos", "word"))


def words(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Just the tokens, as a ``word`` column (plus any ``keep`` columns)."""
    return lines.select(*keep, F.explode(split_words(value_col)).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(word, counts)`` over all lines, most frequent first.

    The count is combined map-side before the shuffle, so a word making a tenth
    of all tokens adds one row per task to the exchange, not a tenth of the data.
    """
    counts = words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))
    return counts.orderBy(F.desc("counts"), "word")


def vocabulary_size(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Exact number of distinct tokens, ``n_words``."""
    return words(lines, value_col).agg(F.count_distinct("word").alias("n_words"))


def vocabulary_size_approx(lines: DataFrame, value_col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens in one pass with a HyperLogLog++ sketch.

    The sketch is merged from per-task sketches of fixed size and depends only
    on the set of tokens, not on their order or partitioning. ``rsd`` 0.01
    keeps the estimate within five percent.
    """
    return words(lines, value_col).agg(
        F.approx_count_distinct("word", rsd).alias("n_words_approx"))


def top_words_per_group(lines: DataFrame, group_col: str = "file", n: int = 10,
                        value_col: str = "value") -> DataFrame:
    """The ``n`` most frequent words of each group, ranked ``rk`` 1..n.

    Ties are broken by the word, ascending. Spark applies the rank limit before
    and after the shuffle, so only ``n`` rows per group and task move.
    """
    counts = (words(lines, value_col, keep=(group_col,))
              .groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("counts")))
    w = Window.partitionBy(group_col).orderBy(F.desc("counts"), F.asc("word"))
    return counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= n)
