"""Teacher popularity reports over the ``click_urls`` table (``click_id, ts, url``).

A click URL ``http://<subject>.<domain>/<teacher>`` names the subject by the
first host label and the teacher by the text after the last slash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import ranking
from loglens.operators.parsing import parse_clicks
from loglens.sources.files import read_table

DEFAULT_N = 3


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_clicks(read_table(spark, data_dir, "click_urls"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.group_item_counts(_pairs(spark, data_dir))


def parse_clicks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and teacher of every click."""
    return _pairs(spark, data_dir)


def teacher_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per teacher over all subjects, least clicked first."""
    return ranking.item_popularity(_pairs(spark, data_dir))


def subject_teacher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (subject, teacher)."""
    return _counts(spark, data_dir)


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct subjects present."""
    return ranking.distinct_keys(_pairs(spark, data_dir), "subject")


def top_teachers_per_subject(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Each subject's ``n`` most clicked teachers, numbered 1..n."""
    return ranking.rank_in_group(_counts(spark, data_dir), n)


def top_teachers_global_rank(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Per-subject top ``n`` with their rank, with gaps, among all pairs."""
    return ranking.global_rank_winners(_counts(spark, data_dir), n)


def top_teacher_lists(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """One row per subject with its ordered top-``n`` list."""
    return ranking.top_n_lists(_counts(spark, data_dir), n)


def top_teachers_for_subjects(spark: SparkSession, data_dir: str,
                              subjects: Sequence[str] = ("math", "art"), n: int = DEFAULT_N) -> DataFrame:
    """Top ``n`` teachers for the listed subjects only."""
    return ranking.top_n_for_groups(_counts(spark, data_dir), subjects, n)


def top_teachers_flat(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Flat top-``n`` rows of every subject."""
    return ranking.top_n_per_group(_counts(spark, data_dir), n)


def teachers_by_clicks(spark: SparkSession, data_dir: str, ascending: bool = False) -> DataFrame:
    """Teacher click counts sorted globally, most clicked first by default."""
    return ranking.sort_by_measure(ranking.item_popularity(_pairs(spark, data_dir)), "counts",
                                   ascending=ascending, tie="teacher")


def dense_rank_sql(view: str, n: int = DEFAULT_N) -> str:
    """Spark SQL: per-subject top ``n`` of ``view``, then a dense rank across winners.

    The dense rank is read from the distinct winning counts (one row per value),
    so the only unpartitioned window orders that small table, not the winners.
    """
    return f"""WITH ranked AS (
  SELECT subject, teacher, counts,
         CAST(ROW_NUMBER() OVER (PARTITION BY subject ORDER BY counts DESC, teacher ASC) AS INT) AS sub_rk
  FROM {view}),
winners AS (SELECT * FROM ranked WHERE sub_rk <= {n}),
levels AS (SELECT counts, CAST(ROW_NUMBER() OVER (ORDER BY counts DESC) AS INT) AS g_rk
           FROM (SELECT DISTINCT counts FROM winners) d)
SELECT w.subject, w.teacher, w.counts, w.sub_rk, l.g_rk
FROM winners w JOIN levels l ON w.counts = l.counts"""


# --- SQL oracles (DuckDB dialect) -------------------------------------------

PARSE_CLICKS_SQL = """SELECT click_id,
  CASE WHEN strpos(url, '://') > 0 THEN split_part(regexp_extract(url, '://([^/:?#]*)', 1), '.', 1) END AS subject,
  CASE WHEN strpos(url, '/') > 0 THEN regexp_extract(url, '([^/]*)$', 1) END AS teacher
FROM click_urls"""

SUBJECT_TEACHER_COUNTS_SQL = f"""SELECT subject, teacher, COUNT(*) AS counts FROM ({PARSE_CLICKS_SQL})
WHERE subject IS NOT NULL AND teacher IS NOT NULL GROUP BY subject, teacher"""

TEACHER_POPULARITY_SQL = f"""SELECT teacher, COUNT(*) AS counts FROM ({PARSE_CLICKS_SQL})
WHERE subject IS NOT NULL AND teacher IS NOT NULL GROUP BY teacher ORDER BY counts ASC"""

TEACHERS_BY_CLICKS_SQL = f"""SELECT teacher, COUNT(*) AS counts FROM ({PARSE_CLICKS_SQL})
WHERE subject IS NOT NULL AND teacher IS NOT NULL GROUP BY teacher ORDER BY counts DESC"""

DISTINCT_SUBJECTS_SQL = f"SELECT DISTINCT subject FROM ({PARSE_CLICKS_SQL}) WHERE subject IS NOT NULL"

TOP_TEACHERS_PER_SUBJECT_SQL = f"""SELECT subject, teacher, counts, sub_rk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INTEGER) AS sub_rk
  FROM ({SUBJECT_TEACHER_COUNTS_SQL})) WHERE sub_rk <= 3"""

TOP_TEACHERS_FLAT_SQL = f"SELECT subject, teacher, counts FROM ({TOP_TEACHERS_PER_SUBJECT_SQL})"

TOP_TEACHERS_FOR_SUBJECTS_SQL = (f"SELECT subject, teacher, counts FROM ({TOP_TEACHERS_PER_SUBJECT_SQL})"
                                 " WHERE subject IN ('math', 'art')")

TOP_TEACHERS_DENSE_RANK_SQL = f"""SELECT subject, teacher, counts, sub_rk,
  CAST(dense_rank() OVER (ORDER BY counts DESC) AS INTEGER) AS g_rk
FROM ({TOP_TEACHERS_PER_SUBJECT_SQL})"""

TOP_TEACHERS_GLOBAL_RANK_SQL = f"""SELECT subject, teacher, counts, sub_rk, g_rk FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INTEGER) AS sub_rk,
            CAST(rank() OVER (ORDER BY counts DESC) AS INTEGER) AS g_rk
  FROM ({SUBJECT_TEACHER_COUNTS_SQL})) WHERE sub_rk <= 3"""
