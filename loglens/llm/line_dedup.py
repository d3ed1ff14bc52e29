"""Remove lines that repeat, exactly or with a few edits, across a corpus.

Two lines are alike if at most one edit for every ``LENGTH_PER_EDIT`` characters of the
shorter one, and no more than ``EDITS``, turns one into the other; very short lines are
only alike if equal. Lines within k edits agree in at least one of k + 1 segments of the
shorter line, shifted by no more than the edits allow. So each line is split into
such segments, and its own substrings are looked up where a segment of a line of
each possible length could stand. Lines that meet are compared by banded
bit-parallel edit distance. Lengths and edits count code points.

A line goes only if it is alike to a line that stays, not through a chain of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.edits import distance_within
from loglens.llm.words import code_points, hash_pieces, mix, text_runs
from loglens.session import materialize

#: Most edits between lines that are alike, and length that a line needs for each of them.
EDITS, LENGTH_PER_EDIT = 2, 10
#: Lines compared with one another in one step; larger groups are dealt into parts, and every two parts meet.
PART = 400
#: So many links between lines that are still undecided are settled on the driver, in order.
FEW_LINKS = 100_000


def allowed_edits(length: np.ndarray) -> np.ndarray:
    """Most edits between a line of each length and a line alike to it that isn't shorter."""
    return np.minimum(EDITS, length // LENGTH_PER_EDIT)


def _segments(length: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the ``edits`` + 1 segments of lines of each length; the last ones take what doesn't divide."""
    size, longer = np.divmod(length, edits + 1)
    n = np.arange(edits + 1)
    starts = size[:, None] * n + np.maximum(0, n - (edits + 1 - longer[:, None]))
    return starts, np.append(starts[:, 1:], length[:, None], axis=1)


def line_entries(line: Column) -> Column:
    """Numbers that name a line's segments and lookups. Different lines that are alike share one.

    Of equal lines handled together, only the first has entries; it stands for all.
    """

    @F.arrow_udf("array<bigint>")
    def entries(lines: pa.Array) -> pa.Array:
        sizes, found, seen = [], [], set()
        for _, data, rows in text_runs(lines):
            data, rows = code_points(data, rows)
            length = np.diff(rows)
            every = np.arange(len(length))
            whole = hash_pieces(data, rows, every, np.zeros(len(length), np.int64), length).tolist()
            new = np.array([not (w in seen or seen.add(w)) for w in whole], bool)
            kept = every[new]
            names, owners = [], []
            for edits, shorter in ((e, d) for e in range(1, EDITS + 1) for d in range(e + 1)):
                target = length[kept] - shorter
                fit = allowed_edits(target) == edits
                some, target = kept[fit], target[fit]
                starts, ends = _segments(target, edits)
                for n in range(edits + 1):
                    # A shift left of n edits before the segment, or of what is left after it, would leave another segment intact.
                    low, high = max(-n, shorter - (edits - n)), min(n, shorter + (edits - n))
                    for shift in range(low, high + 1):
                        s, e = starts[:, n] + shift, ends[:, n] + shift
                        fits = (s >= 0) & (e <= length[some])
                        names.append(mix(hash_pieces(data, rows, some[fits], s[fits], e[fits]) + mix((target[fits] * (EDITS + 1) + n).astype(np.uint64))))
                        owners.append(some[fits])
            names, owners = np.concatenate(names), np.concatenate(owners)
            order = np.argsort(owners, kind="stable")
            found.append(names[order].view(np.int64))
            sizes.append(np.bincount(owners, minlength=len(length)))
        if not found:
            return pa.array([], pa.list_(pa.int64()))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.concatenate(sizes))), pa.int32()), pa.array(np.concatenate(found)))

    return entries(line)


def _links(texts: list[str], part: np.ndarray, crossing: bool) -> list[tuple[int, int]]:
    """All pairs that are alike; if ``crossing``, only those of different parts."""
    length = np.array([len(t) for t in texts])
    counts = np.stack([np.bincount(np.frombuffer(t.encode("utf-32-le"), np.uint32) & 255, minlength=256) for t in texts]).astype(np.int32)
    links = []
    for n in range(1, len(texts)):
        most = allowed_edits(np.minimum(length[:n], length[n]))
        near = np.abs(length[:n] - length[n]) <= most
        if crossing:
            near &= part[:n] != part[n]
        near = np.flatnonzero(near)
        near = near[np.abs(counts[near] - counts[n]).sum(1) <= 2 * most[near]]
        links += [(int(m), n) for m in near if distance_within(texts[m], texts[n], int(most[m])) <= most[m]]
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that are equal in ``entry``, ``p`` and ``q``."""
    now, keys, texts, parts = None, [], [], []

    def linked() -> pa.RecordBatch:
        pairs = _links(texts, np.array(parts), now[1] != now[2]) if len(texts) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([keys[p[i]] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for entry, p, q, part, key, line in zip(*(batch.column(c).to_pylist() for c in ("entry", "p", "q", "part", "key", "line"))):
            if (entry, p, q) != now:
                if texts:
                    yield linked()
                now, keys, texts, parts = (entry, p, q), [], [], []
            keys.append(key)
            texts.append(line)
            parts.append(part)
    if texts:
        yield linked()


def near_lines(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """Every pair of different lines that are alike, once, as their keys ``a`` < ``b``; from ``key`` and ``line``."""
    entries = lines.select("key", F.explode(line_entries(F.col("line"))).alias("entry"))
    same = Window.partitionBy("entry")
    shared = (entries.withColumns({"low": F.min("key").over(same), "high": F.max("key").over(same)}).where("low < high").select("entry", "key").distinct())
    shared = materialize(shared, spark, "line-entries")
    groups = (shared.groupBy("entry").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.sum(F.shiftright("key", 24)).alias("y"))
              .groupBy("n", "x", "y").agg(F.min("entry").alias("entry")))  # the same lines meet once
    parts = F.ceil(F.col("n") / PART).cast("int")
    members = shared.join(groups.select("entry", "n"), "entry").withColumn("part", F.pmod(F.xxhash64(F.lit(2), "key"), parts).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    members = members.select("entry", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "key")
    wanted = shared.select("key").distinct()
    texts = materialize(lines.join(wanted, "key").groupBy("key").agg(F.min("line").alias("line")), spark, "line-texts")
    compared = members.join(texts, "key").repartition("entry", "p", "q").sortWithinPartitions("entry", "p", "q", "key")
    return compared.mapInArrow(_compare, "a bigint, b bigint").distinct()


def _gone(links: DataFrame, spark: SparkSession) -> DataFrame:
    """The lines, ``key``, that go: in order of occurrence, each that is alike to an earlier one that stays.

    ``links`` has the keys ``early`` and ``late`` of alike lines and the latter's place, ``late_at``. Each round settles the
    lines that no undecided line comes before.
    """
    gone = []
    while links.count() > FEW_LINKS:
        stay = links.select("early").distinct().join(links.select(F.col("late").alias("early")).distinct(), "early", "left_anti")
        gone.append(materialize(links.join(stay, "early").select(F.col("late").alias("key")).distinct(), spark, "gone-lines"))
        for end in ("early", "late"):
            links = links.join(gone[-1].withColumnRenamed("key", end), end, "left_anti")
        links = materialize(links, spark, "line-links")
    rest = set()
    for early, late in links.orderBy("late_at").select("early", "late").collect():
        if early not in rest:
            rest.add(late)
    found = spark.createDataFrame([(key,) for key in rest], "key bigint")
    for some in gone:
        found = found.union(some)
    return found


def group_lines(docs: DataFrame, spark: SparkSession, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Every line with a word in it: ``id``, ``line`` (its number from 0), ``key``, ``group``, ``links`` and ``kept``.

    ``key`` is a hash of the line, ``links`` the number of different lines alike to it. Lines are taken in order of their first
    occurrence, by id (nulls last) and number: one that is alike to an earlier line that stays goes, and ``group`` is the key
    of the first such line; any other stays, and is its own group. Of a line that stays, the first occurrence is
    kept, as is every row that repeats its id and number. Null texts have no lines.
    """
    lines = (docs.select(F.col(id).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("number", "line"))
             .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("key", F.xxhash64("line")))
    pairs = materialize(near_lines(lines.select("key", "line"), spark), spark, "line-pairs")
    places = materialize(lines.select("id", "number", "key"), spark, "lines")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "number")
    first = places.groupBy("key").agg(F.min(place).alias("first"))
    counts = pairs.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    linked = materialize(first.join(counts, "key").select("key", F.struct("first", "key").alias("at")), spark, "linked-lines")
    links = pairs.join(linked.toDF("a", "a_at"), "a").join(linked.toDF("b", "b_at"), "b")
    links = links.select(F.least("a_at", "b_at").alias("early_at"), F.greatest("a_at", "b_at").alias("late_at"))
    links = materialize(links.select(F.col("early_at.key").alias("early"), F.col("late_at.key").alias("late"), "early_at", "late_at"), spark, "line-links")
    gone = _gone(links.select("early", "late", "late_at"), spark)
    groups = links.join(gone.withColumnRenamed("key", "early"), "early", "left_anti").groupBy(F.col("late").alias("key")).agg(F.min("early_at")["key"].alias("group"))
    each = first.join(counts, "key", "left").join(groups, "key", "left")
    return places.join(each, "key").select("id", F.col("number").alias("line"), "key", F.coalesce("group", "key").alias("group"),
                                           F.coalesce("links", F.lit(0)).alias("links"), (F.col("group").isNull() & (place == F.col("first"))).alias("kept"))


def drop_repeated_lines(docs: DataFrame, spark: SparkSession, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; blank lines stay."""
    # The key tells lines of documents with the same id apart.
    gone = group_lines(docs, spark, text, id).where("NOT kept").groupBy("id").agg(F.collect_set(F.xxhash64("line", "key")).alias("_gone")).withColumnRenamed("id", "_id")
    joined = docs.join(gone, F.col(id).eqNullSafe(F.col("_id")), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", F.xxhash64(i, F.xxhash64(line)))), "\n")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left)).select(*docs.columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document with its group, its number of links, and whether it is the one that stays."""
    found = group_lines(spark.read.parquet(f"{data_dir}/documents.parquet"), spark)
    return found.select(F.col("id").alias("doc_id"), F.col("line").alias("line_no"), "group", "links", "kept")
