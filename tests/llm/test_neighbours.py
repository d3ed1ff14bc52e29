import numpy as np
import pytest

from loglens.llm import neighbours
from loglens.llm.neighbours import chi_square_quantile, nearest_vectors


def brute_force(rows, queries, count):
    """Neighbours among rows of usable vectors, which are given as doubles."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    found = {}
    for i, v in queries:
        scores = (vectors * np.array(v, dtype=float)).sum(1)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != i][:count]
        found[i] = [(int(ids[n]), float(scores[n])) for n in order]
    return found


def results(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def recall(found, wanted):
    pairs = {(q, i) for q, near in wanted.items() for i, _ in near}
    return len(pairs & {(q, i) for q, near in found.items() for i, _ in near}) / len(pairs)


def test_small_tables_with_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 7), 1.0, -0.0 if i % 2 else 0.0]) for i in range(1, 60)]  # many equal vectors
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 2.0]), (103, [nan, 1.0, 1.0]), (104, [inf, 1.0, 1.0]), (105, []), (None, [9.0, 9.0, 9.0]), (106, [5.0, 5.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in good + odd + good[:5]], "vec_id bigint, embedding array<float>, rank int")
    found = results(nearest_vectors(table, table.where("vec_id % 10 = 0 OR vec_id > 99"), spark, 5))
    assert found == brute_force(good, [r for r in good if r[0] % 10 == 0], 5)
    few = table.where("vec_id < 4")
    assert results(nearest_vectors(few, few, spark, 5)) == brute_force(good[:3], good[:3], 5)
    assert nearest_vectors(table.limit(0), table, spark).collect() == []


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_most_neighbours_are_found_across_cells(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "CELL", 150)
    monkeypatch.setattr(neighbours, "QUERIES", 60)
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(12, 24))
    vectors = (middles[draw.integers(0, 12, 2500)] + spread * draw.normal(size=(2500, 24))) * draw.uniform(0.5, 2, (2500, 1))
    vectors[:900] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = results(nearest_vectors(table, table.where("vec_id % 20 = 0"), spark, 10))
    wanted = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 10)
    assert found.keys() == wanted.keys() and all(len(f) == 10 for f in found.values())
    assert recall(found, wanted) >= 0.9
    assert found[0] == wanted[0]


def test_scores_do_not_depend_on_how_many_are_asked_for():
    draw = np.random.default_rng(3)
    vectors, queries = draw.normal(size=(3000, 8)), draw.normal(size=(5, 8))
    scores_of = neighbours._scores(vectors, queries)
    for places in (np.arange(0), np.arange(7, 20), draw.permutation(3000)):
        assert np.allclose(scores_of(3, places), (vectors[places] * queries[3]).sum(1))


@pytest.mark.parametrize("large_step", [0, 1])  # all scores from one product, or each step's own
def test_search_verifies_the_nearest_projections_first(monkeypatch, large_step):
    monkeypatch.setattr(neighbours, "LARGE_STEP", large_step)
    monkeypatch.setattr(neighbours, "FIRST_STEP", 4)
    vectors = np.array([[float(x)] for x in (1, 2, 3, 4, 9, 5, 6, 7, 8, 0)])
    scores_of = neighbours._scores(vectors, np.array([[2.0], [1.0]]))

    def found(known, reach):
        return sorted(neighbours._search(lambda places: scores_of(1, places), np.arange(10.0), 1, known, reach, 20).tolist())

    assert found(float("-inf"), 10) == [4, 8]  # the whole cell is within reach
    assert found(float("-inf"), 0.2) == [2, 3]  # after four vectors, the limit is 0.2 * (20 - 2 * 3)
    assert found(8, 1.5) == [4, 6]
    assert found(10, 1) == [0]


def test_quantiles():
    assert abs(chi_square_quantile(0.95, 2) - 5.991) < 1e-3 and abs(chi_square_quantile(0.95, 12) - 21.026) < 1e-3
