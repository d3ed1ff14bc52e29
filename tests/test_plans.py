"""Reports over the sf0.01 tables: laws between reports and bounds of estimates."""

import uuid

import pytest
from pyspark.sql import functions as F
from loglens.plans import clicks, game, ip_location, orders, people, text


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_every_line_counts_once(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/access_lines.parquet").count()
    hits = as_dict(ip_location.hits_by_province(spark, data_dir), "province", "counts")
    assert sum(hits.values()) == lines
    assert ip_location.label_access_by_province(spark, data_dir).count() == lines
    matched = as_dict(ip_location.matched_hits_by_province(spark, data_dir), "province", "counts")
    assert matched == {k: v for k, v in hits.items() if k != "unknown"}
    via_sql = as_dict(ip_location.sql_province_function(spark, data_dir), "province", "counts")
    assert via_sql == {(None if k == "unknown" else k): v for k, v in hits.items()}


def test_revenue_laws(spark, data_dir):
    total = orders.total_revenue(spark, data_dir).first().revenue
    assert sum(as_dict(orders.revenue_by_category(spark, data_dir), "category", "revenue").values()) == total
    assert sum(as_dict(orders.revenue_by_province(spark, data_dir), "province", "revenue").values()) == total
    pairs = orders.revenue_by_province_and_category(spark, data_dir).collect()
    assert sum(r.revenue for r in pairs) == total


def test_click_laws(spark, data_dir):
    pairs = clicks.subject_teacher_counts(spark, data_dir).collect()
    popularity = as_dict(clicks.teacher_popularity(spark, data_dir), "teacher", "counts")
    by_teacher = {}
    for r in pairs:
        by_teacher[r.teacher] = by_teacher.get(r.teacher, 0) + r.counts
    assert by_teacher == popularity
    ordered = [r.counts for r in clicks.teachers_by_clicks(spark, data_dir).collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_players_by_province_brute_force(spark, data_dir):
    got = {r.province: (r.logins, r.players) for r in ip_location.players_by_province(spark, data_dir).collect()}
    rules = sorted((r.start_num, r.end_num, r.province) for r in ip_location.parse_ip_rules_table(spark, data_dir)
                   .collect())
    events = game.parse_game_log_table(spark, data_dir).where("type = '2' AND time IS NOT NULL") \
        .select("username", "ip").collect()
    want = {}
    for e in events:
        parts = (e.ip or "").split(".")
        num = None
        if len(parts) == 4 and all(p.isascii() and p.isdigit() and 1 <= len(p) <= 3 and int(p) <= 255
                                   for p in parts):
            num = (int(parts[0]) << 24) + (int(parts[1]) << 16) + (int(parts[2]) << 8) + int(parts[3])
        label = next((name for s, t, name in rules if num is not None and s <= num <= t), "unknown")
        logins, users = want.get(label, (0, set()))
        users.add(e.username)
        want[label] = (logins + 1, users)
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_word_count_law(spark, data_dir):
    counts = text.word_counts(spark, data_dir).collect()
    tokens = text.tokenize_lines(spark, data_dir).count()
    assert sum(r.counts for r in counts) == tokens and min(r.counts for r in counts) > 0
    assert text.vocabulary_size(spark, data_dir).first().n_words == len(counts)


def test_sort_orders(spark, data_dir):
    rows = people.sort_people(spark, data_dir).collect()
    keys = [(-(r.fv if r.fv is not None else float("-inf")), -1 if r.age is None else r.age) for r in rows]
    assert keys == sorted(keys)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    young = people.filter_rows(spark, data_dir)
    young.collect()
    plan = young._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), LessThanOrEqual(age,13)]" in plan
    hits = ip_location.hits_by_province(spark, data_dir)
    hits.collect()
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan and "line_id" not in plan
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_batch_word_counts_add_up(spark, data_dir):
    from loglens.plans import streams

    per_batch = streams.stream_batch_word_count(spark, data_dir).collect()
    assert min(r.counts for r in per_batch) > 0
    totals = {}
    for r in per_batch:
        totals[r.word] = totals.get(r.word, 0) + r.counts
    assert totals == as_dict(text.word_counts(spark, data_dir), "word", "counts")


def test_status_counts_add_up(spark, data_dir):
    found = ip_location.status_by_province(spark, data_dir)
    per_province = {r.province: r.n for r in found.groupBy("province").agg(F.sum("counts").alias("n")).collect()}
    assert per_province == as_dict(ip_location.hits_by_province(spark, data_dir), "province", "counts")
    assert found.where("status IS NULL").count() > 0


def test_catalog_table_is_made_once(spark, data_dir):
    from pyspark.errors import AnalysisException

    from loglens.plans.people import create_catalog_table

    name = f"people_{uuid.uuid4().hex[:8]}"
    rows = create_catalog_table(spark, data_dir, name)
    people = spark.read.parquet(f"{data_dir}/people.parquet").select("id", "name")
    assert rows.count() == people.count() and rows.exceptAll(people).count() == 0
    with pytest.raises(AnalysisException):
        create_catalog_table(spark, data_dir, name)
    assert spark.table(name).count() == people.count()


def test_sql_province_function_is_a_join(spark, data_dir):
    plan = ip_location.sql_province_function(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Python" not in plan and "Pandas" not in plan
