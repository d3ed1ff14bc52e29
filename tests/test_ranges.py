import random

from pyspark.sql import functions as F
from loglens.operators.ranges import range_join, range_lookup

RULES = [(16777472, 16778239, "North"), (16779264, 16781311, "South")]
POINTS = ["1.0.1.0", "1.0.3.255", "1.0.4.0", "1.0.8.0"]


def frames(spark, rules=RULES, points=POINTS):
    r = spark.createDataFrame(rules, "start_num bigint, end_num bigint, province string")
    from loglens.functions import ipv4_to_number

    p = spark.createDataFrame([(i, ip) for i, ip in enumerate(points)], "line_id bigint, ip string")
    return p.withColumn("ip_num", ipv4_to_number(F.col("ip"))), r


def test_lookup_labels_every_point_once(spark):
    p, r = frames(spark)
    got = [x.province for x in range_lookup(p, r).orderBy("line_id").collect()]
    assert got == ["North", "North", "unknown", "South"]


def test_range_join_emits_every_overlap(spark):
    p, r = frames(spark, rules=RULES + [(16777000, 16777500, "Wide")])
    got = sorted((x.line_id, x.province) for x in range_join(p, r).collect())
    assert got == [(0, "North"), (0, "Wide"), (1, "North"), (3, "South")]


def brute_force(points, rules):
    out = []
    for pid, v in points:
        for s, e, name in rules:
            if v is not None and s <= v <= e:
                out.append((pid, name))
    return sorted(out)


def test_binned_join_equals_plain_join(spark):
    rng = random.Random(7)
    rules = []
    for i in range(60):
        s = rng.randrange(0, 2**32 - 1)
        width = rng.choice([0, 1, 255, 65535, 65536, 300000, 2**24])
        rules.append((s, min(s + width, 2**32 - 1), f"r{i}"))
    points = [(i, rng.choice([rng.randrange(0, 2**32), rules[i % 60][0], rules[i % 60][1], None]))
              for i in range(400)]
    rdf = spark.createDataFrame(rules, "start_num bigint, end_num bigint, province string")
    pdf = spark.createDataFrame(points, "line_id bigint, ip_num bigint")
    for limit in (10**7, 0):  # broadcast and shuffled plans
        got = sorted((x.line_id, x.province) for x in range_join(pdf, rdf, broadcast_rows=limit).collect())
        assert got == brute_force(points, rules)


def test_plans_use_hash_joins(spark):
    p, r = frames(spark)
    plan = range_lookup(p, r)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    shuffled = range_lookup(p, r, broadcast_rows=0)
    shuffled.collect()
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert [x.province for x in shuffled.orderBy("line_id").collect()] == ["North", "North", "unknown", "South"]


def test_lookup_uses_the_version_in_force(spark):
    from loglens.operators.ranges import range_lookup_at

    versions = spark.createDataFrame([(10, 20, None, "2024-02-11", "Old"), (10, 20, "2024-02-11", None, "New"), (30, 200_000, "2024-02-01", "2024-02-02", "Day")],
                                     "start_num bigint, end_num bigint, valid_from string, valid_to string, province string")
    versions = versions.withColumns({c: F.to_timestamp_ntz(c) for c in ("valid_from", "valid_to")})
    points = [(15, "2024-02-10 23:59:59", "Old"), (15, "2024-02-11 00:00:00", "New"), (200_000, "2024-02-01 00:00:00", "Day"), (30, "2024-02-02 00:00:00", "unknown"),
              (25, "2024-02-01 00:00:00", "unknown"), (None, "2024-02-01 00:00:00", "unknown")]
    table = spark.createDataFrame(points, "ip_num bigint, time string, wanted string").withColumn("time", F.to_timestamp_ntz("time"))
    for rows in (0, 10**6):  # shuffled, then broadcast
        found = range_lookup_at(table, versions, "ip_num", "time", broadcast_rows=rows).collect()
        assert len(found) == len(points) and all(r.province == r.wanted for r in found)
