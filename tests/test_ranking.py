from loglens.operators import ranking

ROWS = [("math", "ann", 5), ("math", "bo", 4), ("math", "cy", 4), ("art", "di", 2), ("art", "ann", 1)]


def counts(spark):
    return spark.createDataFrame(ROWS, "subject string, teacher string, counts bigint")


def test_rank_in_group_breaks_ties_by_item(spark):
    got = sorted(tuple(r) for r in ranking.rank_in_group(counts(spark), 2).collect())
    assert got == [("art", "ann", 1, 2), ("art", "di", 2, 1), ("math", "ann", 5, 1), ("math", "bo", 4, 2)]


def test_dense_rank_after_the_cut(spark):
    winners = ranking.dense_rank_winners(ranking.rank_in_group(counts(spark), 2))
    assert {(r.subject, r.teacher): r.g_rk for r in winners.collect()} == {
        ("math", "ann"): 1, ("math", "bo"): 2, ("art", "di"): 3, ("art", "ann"): 4}


def test_global_rank_before_the_cut(spark):
    got = ranking.global_rank_winners(counts(spark), 2)
    assert {(r.subject, r.teacher): (r.sub_rk, r.g_rk) for r in got.collect()} == {
        ("math", "ann"): (1, 1), ("math", "bo"): (2, 2), ("art", "di"): (1, 4), ("art", "ann"): (2, 5)}


def test_ties_share_a_global_rank_with_n_3(spark):
    got = ranking.global_rank_winners(counts(spark), 3)
    assert sorted(r.g_rk for r in got.collect()) == [1, 2, 2, 4, 5]


def test_top_lists_are_ordered(spark):
    got = {r.subject: [(e.teacher, e.counts) for e in r.top] for r in ranking.top_n_lists(counts(spark), 2).collect()}
    assert got == {"math": [("ann", 5), ("bo", 4)], "art": [("di", 2), ("ann", 1)]}


def test_top_for_groups(spark):
    assert ranking.top_n_for_groups(counts(spark), ["art", "none"], 1).collect()[0].teacher == "di"
    assert ranking.top_n_for_groups(counts(spark), [], 3).count() == 0


def test_popularity_and_counts(spark):
    pairs = spark.createDataFrame([("m", "a"), ("m", "a"), ("x", "a"), ("m", "b"), (None, "c"), ("m", None)],
                                  "subject string, teacher string")
    assert [tuple(r) for r in ranking.item_popularity(pairs).collect()] == [("b", 1), ("a", 3)]
    assert sorted(tuple(r) for r in ranking.group_item_counts(pairs).collect()) == [
        ("m", "a", 2), ("m", "b", 1), ("x", "a", 1)]
    assert sorted(r.subject for r in ranking.distinct_keys(pairs, "subject").collect()) == ["m", "x"]
