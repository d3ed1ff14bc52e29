"""Nearest vectors by inner product, found in a few random projections.

Each vector is given one more component, so that all have the length of the
longest; the largest inner product then means the smallest distance. A projection onto
a few normally distributed directions keeps distances on average: a projected squared
distance, divided by the true one, follows a chi-square distribution. A kd-tree over the
projections cuts all vectors into cells. A search first looks at its own cell, then at all
cells that are near enough, and in each of them takes vectors by their projected distance,
nearest first. It stops as soon as the distribution says that a vector
nearer than those already found would have come up by now.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize

#: Directions that vectors are projected onto, and the chance of finding a neighbour by the time a search stops.
DIRECTIONS, CERTAINTY = 12, 0.95
#: Vectors in a cell, about, and the most that one task compares with its queries.
CELL = 20_000
#: Projections that the tree's cuts are taken from, and how many of them each cell needs at least.
SAMPLE, SAMPLE_PER_CELL = 65_536, 64
#: Queries that one task answers; beyond that, several tasks hold the same vectors.
QUERIES = 200_000
#: Vectors verified first; each further step takes twice as many.
FIRST_STEP = 256
#: Queries whose scores are worked out together, once a step takes more than this share of a cell's vectors.
TOGETHER, LARGE_STEP = 16, 1 / 32


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with probability ``share``."""
    low, high = 0.0, 100.0 * freedom
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


class Tree:
    """A kd-tree of ``depth`` levels: each cell is cut in the middle of its widest direction."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.direction, self.cut = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        self.low, self.high = (np.full((2**depth, sample.shape[1]), x) for x in (-np.inf, np.inf))
        cells = [sample]
        for node in range(2**depth - 1):
            own = cells[node]
            d = int(np.argmax(own.max(0) - own.min(0)))
            self.direction[node], self.cut[node] = d, np.median(own[:, d])
            right = own[:, d] > self.cut[node]
            cells += [own[~right], own[right]] if right.any() else [own, own]
        for cell in range(2**depth):
            node = cell + 2**depth - 1
            while node:
                node, is_right = (node - 1) // 2, node % 2 == 0
                side, nearer = (self.low, max) if is_right else (self.high, min)
                side[cell, self.direction[node]] = nearer(side[cell, self.direction[node]], self.cut[node])

    def cell_of(self, projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (projected[np.arange(len(projected)), self.direction[node]] > self.cut[node])
        return node - (2**self.depth - 1)

    def distances(self, projected: np.ndarray) -> np.ndarray:
        """Squared distance of a projected vector from each cell."""
        return (np.maximum(np.maximum(self.low - projected, projected - self.high), 0) ** 2).sum(1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _scores(vectors: np.ndarray, queries: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function for the scores of one query, given by its row, with the vectors at some places.

    To copy many vectors out of a cell takes longer than to multiply all of them where they are.
    """
    every = functools.cache(lambda: queries @ vectors.T)

    def of(row: int, places: np.ndarray) -> np.ndarray:
        return every()[row][places] if len(places) > LARGE_STEP * len(vectors) else vectors[places] @ queries[row]

    return of


def _search(scores_of: Callable[[np.ndarray], np.ndarray], distances: np.ndarray, count: int, known: float, reach: float, base: float) -> np.ndarray:
    """Places of the ``count`` vectors with the highest scores, and one more, among those that the stopping test lets it verify.

    ``known`` is a score that ``count`` vectors reach elsewhere, ``base`` minus twice a score is a squared distance.
    """
    limit = reach * (base - 2 * known)
    ahead = np.flatnonzero(distances <= limit)
    best, scores, step = np.zeros(0, int), np.zeros(0), FIRST_STEP
    while len(ahead):
        if len(ahead) > step:
            order = np.argpartition(distances[ahead], step)
            now, ahead = ahead[order[:step]], ahead[order[step:]]
        else:
            now, ahead = ahead, ahead[:0]
        new = scores_of(now)
        if len(best) > count:
            better = new >= scores.min()
            now, new = now[better], new[better]
        best, scores = np.append(best, now), np.append(scores, new)
        if len(best) > count:
            top = np.argpartition(-scores, count)[:count + 1]
            best, scores = best[top], scores[top]
            limit = min(limit, reach * max(base - 2 * scores.min(), 0))
            ahead = ahead[distances[ahead] <= limit]
        step *= 2
    return best


class Search:
    """What tasks need to know: the projection, the tree, and how far a search reaches."""

    def __init__(self, size: int, longest: float, count: int, seed: int):
        self.directions = np.random.default_rng(seed).standard_normal((size + 1, DIRECTIONS))
        self.longest, self.count = longest, count
        self.reach = chi_square_quantile(CERTAINTY, DIRECTIONS)
        self.tree, self.salts, self.slices = None, 1, 1

    def project(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        rest = np.zeros(len(vectors)) if is_query else np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))
        return vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results for rows in order of their block, where a block's vectors come before its queries."""
        held: dict[str, list] = {"block": None, "ids": [], "vectors": []}
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for low, high in zip(*_runs(blocks, batch.column("is_query").to_numpy(zero_copy_only=False))):
                part = batch.slice(low, high - low)
                if blocks[low] != held["block"]:
                    held = {"block": blocks[low], "ids": [], "vectors": []}
                if not part.column("is_query")[0].as_py():
                    held["ids"].append(part.column("ids"))
                    held["vectors"].append(_matrix(part.column("vector")))
                elif held["vectors"]:
                    if len(held["vectors"]) > 1 or "projected" not in held:
                        held["vectors"] = [np.concatenate(held["vectors"])]
                        held["ids"] = [pa.concat_arrays(held["ids"])]
                        held["projected"] = self.project(held["vectors"][0], False)
                    yield self._results(part, held["ids"][0], held["vectors"][0], held["projected"])

    def _results(self, queries: pa.RecordBatch, ids: pa.Array, vectors: np.ndarray, projected: np.ndarray) -> pa.RecordBatch:
        wanted = _matrix(queries.column("vector"))
        known = queries.column("known").to_numpy(zero_copy_only=False)
        rows, places, scores = [], [], []
        lengths = (projected**2).sum(1)
        for row, (query, p) in enumerate(zip(wanted, self.project(wanted, True))):
            if row % TOGETHER == 0:
                scores_of = _scores(vectors, wanted[row:row + TOGETHER])
            distances = lengths - 2 * (projected @ p) + p @ p
            best = _search(functools.partial(scores_of, row % TOGETHER), distances, self.count, known[row], self.reach, self.longest + query @ query)
            rows.append(np.full(len(best), row))
            places.append(best)
            scores.append((vectors[best] * query).sum(1))  # unlike a matrix product, the same for equal vectors wherever they stand
        rows, places, scores = (np.concatenate(x) for x in (rows, places, scores))
        return pa.RecordBatch.from_arrays([queries.column("key").take(pa.array(rows)), ids.take(pa.array(places)), pa.array(scores)], ["key", "ids", "score"])

    def cells_for(self, vectors: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, its own cell and the others within its reach."""
        projected = self.project(vectors, True)
        for p, home, base, score in zip(projected, self.tree.cell_of(projected), self.longest + (vectors**2).sum(1), known):
            yield home, np.flatnonzero(self.tree.distances(p) <= self.reach * (base - 2 * score))


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of rows that are equal in all columns."""
    new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    cuts = np.flatnonzero(new) + 1
    return np.append(0, cuts), np.append(cuts, len(columns[0]))


def usable(vector: Column) -> Column:
    """Whether a vector is there, isn't zero, and has finite components only."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)


def _different(rows: DataFrame, most: int) -> DataFrame:
    """One row for each different vector with its ``most`` smallest ids, which are all that a result can need."""
    first = Window.partitionBy("key").orderBy("id")
    few = rows.dropDuplicates(["key", "id"]).withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most)
    return few.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))


def nearest_vectors(table: DataFrame, queries: DataFrame, spark: SparkSession, count: int = 20, id: str = "vec_id",
                    vector: str = "embedding", seed: int = 1) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``count`` vectors of ``table`` nearest to each of ``queries``.

    Score is the inner product in double precision; ties go to the smaller id, and a
    query never finds rows of its own id. Both tables have a whole number ``id`` and an array ``vector``. Rows
    without id, and vectors that are null, zero or of another length than most in ``table``, or that hold
    null or non-finite components, take no part. Equal vectors are searched once, however many rows hold them. Each
    neighbour is found with a probability of ``CERTAINTY`` at least.
    """
    v = F.col("vector")
    key = F.struct(F.xxhash64(F.lit(1), v).alias("x"), F.xxhash64(F.lit(2), v).alias("y"))

    def read(df: DataFrame) -> DataFrame:
        return df.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector")).where(usable(v) & F.col("id").isNotNull())

    squares = F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    shape = read(table).groupBy(F.size(v).alias("size")).agg(F.count("*").alias("n"), F.max(squares).alias("longest")).orderBy(F.desc("n"), "size").first()
    if shape is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    search = Search(shape["size"], shape["longest"], count, seed)
    points, wanted = (read(df).where(F.size(v) == shape["size"]).withColumn("key", key) for df in (table, queries))
    points = materialize(_different(points, count + 1), spark, "vectors")
    asked = materialize(wanted.dropDuplicates(["key"]).select("key", "vector"), spark, "asked")

    n, n_asked = points.count(), asked.count()
    depth = max(0, min(math.ceil(math.log2(n / CELL)), int(math.log2(max(1, min(n, SAMPLE) / SAMPLE_PER_CELL)))))
    sample = points.orderBy("key").limit(SAMPLE if depth else 1).select("vector").toArrow()  # keys are hashes, so this draws at random
    search.tree = Tree(search.project(_matrix(sample["vector"].combine_chunks()), False), depth)
    search.salts, search.slices = math.ceil(n / (CELL * 2**depth)), math.ceil(n_asked / QUERIES)

    @F.arrow_udf("int")
    def cell_of(vectors: pa.Array) -> pa.Array:
        return pa.array(search.tree.cell_of(search.project(_matrix(vectors), False)), pa.int32())

    @F.arrow_udf("home int, cells array<int>")
    def cells_for(vectors: pa.Array, known: pa.Array) -> pa.Array:
        found = list(search.cells_for(_matrix(vectors), known.to_numpy(zero_copy_only=False)))
        return pa.StructArray.from_arrays([pa.array([h for h, _ in found], pa.int32()), pa.array([c for _, c in found], pa.list_(pa.int32()))],
                                          ["home", "cells"])

    def block(cell: Column, salt: Column, part: Column) -> Column:
        return (cell.cast("bigint") * search.salts + salt) * search.slices + part

    def look(asked: DataFrame, cells: Column, salts: int) -> DataFrame:
        """The nearest vectors in the blocks of the given cells."""
        every = points.withColumn("cell", cell_of("vector")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(search.slices - 1))))
        every = every.select(F.lit(False).alias("is_query"), "key", "ids", "vector", F.lit(None).cast("double").alias("known"),
                             block(F.col("cell"), F.pmod(F.hash("key"), F.lit(search.salts)), F.col("part")).alias("block"))
        visits = asked.withColumn("cell", F.explode(cells)).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        visits = visits.select(F.lit(True).alias("is_query"), "key", F.lit(None).cast("array<bigint>").alias("ids"), "vector", "known",
                               block(F.col("cell"), F.col("salt"), F.pmod(F.hash("key"), F.lit(search.slices))).alias("block"))
        rows = every.unionByName(visits).repartition("block").sortWithinPartitions("block", "is_query")
        return rows.mapInArrow(search.answer, "key struct<x: bigint, y: bigint>, ids array<bigint>, score double")

    # The vectors nearest in the own cell bound how far the search goes beyond it.
    asked = asked.withColumn("known", F.lit(float("-inf")))
    first = materialize(look(asked.withColumn("near", cells_for("vector", F.lit(0.0))), F.array("near.home"), 1), spark, "near")
    bounds = first.groupBy("key").agg(F.when(F.count("*") > count, F.min("score")).alias("score"))
    asked = asked.drop("known").join(bounds, "key", "left").withColumn("known", F.coalesce("score", F.lit(float("-inf")))).drop("score")
    found = look(asked.withColumn("near", cells_for("vector", "known")), F.col("near.cells"), search.salts)

    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    few = found.withColumn("vec_id", F.explode("ids")).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count + 1)
    lists = few.groupBy("key").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("i")))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["i"] != F.col("id")), 1, count)
    return (wanted.select("id", "key").distinct().join(lists, "key").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.i").alias("vec_id"), (-F.col("one.s")).alias("score")))


def search_embeddings(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(table, table.where(F.col("vec_id") % 20 == 0), spark, count)
