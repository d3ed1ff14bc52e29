"""Relational reports over the ``people`` (id, name, age, fv, nation) and
``countries`` (ename, cname) tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.sql_functions import register_geometric_mean
from loglens.operators import relational as rel
from loglens.session import fresh_dir
from loglens.sources import sinks
from loglens.sources.files import read_table


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def read_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table with its stored schema."""
    return _people(spark, data_dir)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, name and age times ten."""
    return rel.project(_people(spark, data_dir), "id", "name", age_x10=F.col("age") * 10)


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons aged 13 or younger."""
    return rel.filter_rows(_people(spark, data_dir), F.col("age") <= 13)


def sort_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """All persons, best score first, younger first among equals."""
    return rel.sort_people(_people(spark, data_dir))


HIGH_SCORE_SPARK_SQL = """SELECT id, name, age, fv FROM {people}
WHERE fv > 98 ORDER BY fv DESC, age ASC NULLS FIRST"""


def _view(name: str) -> str:
    """A view name of this call's own, so concurrent reports never share a view."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def high_score_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a people view: scores above 98, best first, younger first."""
    view = _view("people")
    return rel.sql_over_views(spark, HIGH_SCORE_SPARK_SQL.format(people=view), **{view: _people(spark, data_dir)})


def _join_cols(df: DataFrame, people: DataFrame, countries: DataFrame) -> DataFrame:
    return df.select(people["id"], people["name"], people["nation"], countries["cname"])


def inner_join_people_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with the native name of their country; duplicates multiply."""
    p, c = _people(spark, data_dir), _countries(spark, data_dir)
    return _join_cols(rel.inner_join(p, c, "nation", "ename"), p, c)


def left_join_people_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All persons, with the native country name where one matches."""
    p, c = _people(spark, data_dir), _countries(spark, data_dir)
    return _join_cols(rel.left_join(p, c, "nation", "ename"), p, c)


def hinted_join(spark: SparkSession, data_dir: str, strategy: str = "sort-merge") -> DataFrame:
    """The people-countries join with a caller-chosen physical strategy."""
    p, c = _people(spark, data_dir), _countries(spark, data_dir)
    return _join_cols(rel.hinted_join(p, c, "nation", "ename", strategy), p, c)


def geometric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of all scores."""
    return rel.geometric_mean(_people(spark, data_dir), "fv")


def sql_geometric_mean(spark: SparkSession, data_dir: str, name: str = "gm") -> DataFrame:
    """Per-nation geometric mean of scores through a registered SQL aggregate."""
    register_geometric_mean(spark, name)
    view = _view("people")
    return rel.sql_over_views(
        spark, f"SELECT nation, {name}(fv) AS geomean FROM {view} GROUP BY nation",
        **{view: _people(spark, data_dir)})


ADULTS_VIEW_SQL = "SELECT * FROM {people} WHERE age >= 18"
ADULTS_PER_COUNTRY_SQL = """SELECT a.nation, COUNT(*) AS adults, BOOL_OR(k.ename IS NOT NULL) AS known
FROM {adults} a LEFT JOIN (SELECT DISTINCT ename FROM {countries}) k ON a.nation = k.ename
GROUP BY a.nation"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults per country through a view defined on another view."""
    names = {"people": _view("people"), "countries": _view("countries"), "adults": _view("adults")}
    _people(spark, data_dir).createOrReplaceTempView(names["people"])
    _countries(spark, data_dir).createOrReplaceTempView(names["countries"])
    spark.sql(ADULTS_VIEW_SQL.format(**names)).createOrReplaceTempView(names["adults"])
    return spark.sql(ADULTS_PER_COUNTRY_SQL.format(**names))


def geometric_mean_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-nation geometric mean of scores from built-in partial aggregates."""
    return rel.geometric_mean(_people(spark, data_dir), "fv", by=["nation"])


def write_csv_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """People written as headerless CSV (the target must not exist), read back."""
    people = _people(spark, data_dir)
    path = out or fresh_dir(spark, "people-csv")
    sinks.write_csv(people, path)
    # An empty unquoted field is null and "" is empty text, so nothing else may stand for null.
    return (spark.read.schema(people.schema).option("escape", '"').option("nullValue", "\u0000").option("emptyValue", "")
            .csv(path))


def create_catalog_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Ids and names of people in a new persistent catalog table, read back by its name.

    Fails if the table exists. Without ``name``, the table gets an unused one.
    """
    name = name or _view("people_names")
    people = _people(spark, data_dir).select("id", "name")
    sinks.create_table(spark, name, "id BIGINT, name STRING", if_exists="fail")
    people.write.insertInto(name)
    return spark.table(name)


def write_json_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """People written as JSON lines (the target must not exist), read back."""
    people = _people(spark, data_dir)
    path = out or fresh_dir(spark, "people-json")
    sinks.write_json(people, path)
    return spark.read.schema(people.schema).json(path)


def write_parquet_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """People written as Parquet (the target must not exist), read back."""
    path = out or fresh_dir(spark, "people-parquet")
    sinks.write_parquet(_people(spark, data_dir), path)
    return spark.read.parquet(path)


# --- SQL oracles (DuckDB dialect) -------------------------------------------

READ_PARQUET_TABLE_SQL = "SELECT * FROM people"
PROJECT_COLUMNS_SQL = "SELECT id, name, age * 10 AS age_x10 FROM people"
FILTER_ROWS_SQL = "SELECT * FROM people WHERE age <= 13"
SORT_PEOPLE_SQL = "SELECT * FROM people ORDER BY fv DESC NULLS LAST, age ASC NULLS FIRST"
HIGH_SCORE_PEOPLE_SQL = "SELECT id, name, age, fv FROM people WHERE fv > 98 ORDER BY fv DESC, age ASC NULLS FIRST"
INNER_JOIN_PEOPLE_COUNTRIES_SQL = """SELECT p.id, p.name, p.nation, c.cname
FROM people p JOIN countries c ON p.nation = c.ename"""
LEFT_JOIN_PEOPLE_COUNTRIES_SQL = """SELECT p.id, p.name, p.nation, c.cname
FROM people p LEFT JOIN countries c ON p.nation = c.ename"""
HINTED_JOIN_SQL = INNER_JOIN_PEOPLE_COUNTRIES_SQL
_GM = """CASE WHEN COUNT(fv) = 0 THEN NULL WHEN COUNT(*) FILTER (WHERE fv = 0) > 0 THEN 0.0
  WHEN COUNT(*) FILTER (WHERE fv < 0) % 2 = 1 THEN NULL
  ELSE exp(AVG(CASE WHEN fv <> 0 THEN ln(abs(fv)) END)) END"""
GEOMETRIC_MEAN_SQL = f"SELECT {_GM} AS geomean FROM people"
SQL_GEOMETRIC_MEAN_SQL = f"SELECT nation, {_GM} AS geomean FROM people GROUP BY nation"
CREATE_CATALOG_TABLE_SQL = "SELECT id, name FROM people"
GEOMETRIC_MEAN_BY_NATION_SQL = SQL_GEOMETRIC_MEAN_SQL
SQL_OVER_VIEWS_SQL = """SELECT p.nation, COUNT(*) AS adults,
  BOOL_OR(COALESCE(p.nation IN (SELECT ename FROM countries), false)) AS known
FROM people p WHERE p.age >= 18 GROUP BY p.nation"""
WRITE_CSV_TABLE_SQL = "SELECT * FROM people"
WRITE_JSON_TABLE_SQL = "SELECT * FROM people"
WRITE_PARQUET_TABLE_SQL = "SELECT * FROM people"
