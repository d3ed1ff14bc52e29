"""Word statistics over the ``text_lines`` table (``line_id, file, value``).

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect)
and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import text
from loglens.session import fresh_dir
from loglens.sources import sinks
from loglens.sources.files import read_lines, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its line and position."""
    return text.tokenize_lines(_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token, most frequent first."""
    return text.word_count(_lines(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct tokens."""
    return text.vocabulary_size(_lines(spark, data_dir))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens, within five percent."""
    return text.vocabulary_size_approx(_lines(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each source file."""
    return text.top_words_per_group(_lines(spark, data_dir), "file", n).select(
        "file", "word", "counts", "rk")


def write_word_counts_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word counts written as ``(word,counts)`` text lines, read back as ``line``."""
    path = out or fresh_dir(spark, "word-counts")
    sinks.write_text(text.word_count(_lines(spark, data_dir)), path, style="tuple")
    return read_lines(spark, path, line_sep="\n").withColumnRenamed("value", "line")


# --- SQL oracles (DuckDB dialect) -------------------------------------------

TOKEN_ARRAYS_SQL = """SELECT line_id, file,
  CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(value, ' '), ' ') END AS w
FROM text_lines"""

TOKENIZE_LINES_SQL = f"""SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM ({TOKEN_ARRAYS_SQL})"""

WORD_COUNTS_SQL = f"""SELECT word, COUNT(*) AS counts FROM (SELECT unnest(w) AS word FROM ({TOKEN_ARRAYS_SQL}))
GROUP BY word ORDER BY counts DESC"""

VOCABULARY_SIZE_SQL = f"""SELECT COUNT(DISTINCT word) AS n_words
FROM (SELECT unnest(w) AS word FROM ({TOKEN_ARRAYS_SQL}))"""

TOP_WORDS_PER_FILE_SQL = f"""SELECT file, word, counts, CAST(rk AS INTEGER) AS rk FROM (
  SELECT file, word, counts, row_number() OVER (PARTITION BY file ORDER BY counts DESC, word ASC) AS rk
  FROM (SELECT file, word, COUNT(*) AS counts
        FROM (SELECT file, unnest(w) AS word FROM ({TOKEN_ARRAYS_SQL})) GROUP BY file, word))
WHERE rk <= 10"""

WRITE_WORD_COUNTS_TEXT_SQL = f"""SELECT '(' || word || ',' || CAST(counts AS VARCHAR) || ')' AS line
FROM ({WORD_COUNTS_SQL})"""
