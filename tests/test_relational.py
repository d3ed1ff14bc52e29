import math

import pytest

from loglens.functions.sql_functions import register_geometric_mean
from loglens.operators import relational as rel


def test_sort_people(spark):
    df = spark.createDataFrame([("a", 40, 70.0), ("b", 35, 500.0), ("c", 22, 60.0), ("d", 22, 70.0),
                                ("e", None, 70.0), ("f", 1, None)], "name string, age int, fv double")
    assert [r.name for r in rel.sort_people(df).collect()] == ["b", "e", "d", "a", "c", "f"]


def test_joins(spark):
    # Made-up rows: a country listed twice, a null, a different case and a country that is missing.
    users = spark.createDataFrame([(10, "Ines", "Chile"), (11, "Tomo", None), (12, "Ada", "chile"), (13, "Bo", "Kenya"), (14, "Li", "Peru")],
                                  "id bigint, name string, nation string")
    nations = spark.createDataFrame([("Chile", "CL"), ("Chile", "Republic of Chile"), ("Kenya", "KE"), ("Fiji", "FJ")], "ename string, cname string")
    inner = rel.inner_join(users, nations, "nation", "ename").collect()
    assert sorted((r.id, r.cname) for r in inner) == [(10, "CL"), (10, "Republic of Chile"), (13, "KE")]
    left = rel.left_join(users, nations, "nation", "ename").collect()
    assert len(left) == 6 and sorted(r.id for r in left if r.cname is None) == [11, 12, 14]


@pytest.mark.parametrize("strategy,operator", [("broadcast", "BroadcastHashJoin"), ("sort-merge", "SortMergeJoin")])
def test_hinted_join_uses_the_chosen_strategy(spark, strategy, operator):
    a = spark.range(100).withColumnRenamed("id", "k")
    b = spark.range(50).withColumnRenamed("id", "j")
    joined = rel.hinted_join(a, b, "k", "j", strategy)
    assert joined.count() == 50
    assert operator in joined._jdf.queryExecution().executedPlan().toString()


CASES = [(list(range(1, 11)), 4.528728688), ([2.0, 8.0, None], 4.0), ([-2.0, -8.0], 4.0), ([0.0, 5.0], 0.0),
         ([-2.0, 8.0], None), ([], None), ([None], None), ([3.0], 3.0)]


@pytest.mark.parametrize("values,expected", CASES)
def test_geometric_mean(spark, values, expected):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    got = rel.geometric_mean(df, "x").first().geomean
    assert (got is None and expected is None) or got == pytest.approx(expected, rel=1e-9)


def test_geometric_mean_stays_finite(spark):
    got = rel.geometric_mean(spark.range(1, 172).toDF("x"), "x").first().geomean
    assert math.isfinite(got) and got > 60


def test_sql_aggregate_equals_dataframe_form(spark):
    rows = [("a", 1.0), ("a", 10.0), ("b", -2.0), ("b", -8.0), ("c", 0.0), ("c", 3.0), ("d", -1.0),
            (None, 4.0), ("e", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    register_geometric_mean(spark, "gm")
    df.createOrReplaceTempView("gm_input")
    sql = {r.g: r.v for r in spark.sql("SELECT g, gm(x) AS v FROM gm_input GROUP BY g").collect()}
    frame = {r.g: r.geomean for r in rel.geometric_mean(df, "x", by=["g"]).collect()}
    assert sql.keys() == frame.keys()
    for k in sql:
        assert (sql[k] is None and frame[k] is None) or sql[k] == pytest.approx(frame[k])


def test_sql_over_chained_views(spark):
    people = spark.createDataFrame([(1, 20), (2, 10), (3, 30)], "id bigint, age int")
    rel.sql_over_views(spark, "SELECT * FROM p WHERE age >= 18", p=people).createOrReplaceTempView("adults_v")
    assert spark.sql("SELECT COUNT(*) AS n FROM adults_v").first().n == 2
