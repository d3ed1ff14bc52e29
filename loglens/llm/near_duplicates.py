"""Group near-duplicate documents with Order MinHash.

A sketch keeps, for each of several hash functions, the few smallest of a text's
five-word sequences, numbered where they repeat, in the order in which the text has
them. Texts that agree in an entry of the sketch share content in the same
order. Such candidates are compared exactly: they are linked if they share at
least 80% of their distinct sequences and a banded alignment of their words
confirms it. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.edits import distance_within
from loglens.llm.membership import split_by_keys
from loglens.llm.words import NOT_SPACE, find_words, hash_words, mix, text_runs
from loglens.session import materialize

#: Words of a sequence, and the share of sequences that near-duplicates have in common.
SEQUENCE, SIMILARITY = 5, 0.8
#: Entries of a sketch, and sequences kept in each. Texts that share 80% agree in an entry with probability 0.5.
ENTRIES, KEPT = 12, 3
#: Texts compared with one another in one step; larger groups of candidates are dealt into parts, and every two parts meet.
PART = 400

_MAX = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, ENTRIES + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(101, 101 + ENTRIES, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(201, 201 + SEQUENCE, dtype=np.uint64)) | np.uint64(1)


def _sequences(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their bounds by row, hashes of all sequences, and theirs. A shorter text is one sequence."""
    starts, ends = find_words(data, rows, NOT_SPACE)
    words, bounds = hash_words(data, starts, ends), np.searchsorted(starts, rows)
    sizes = np.diff(bounds)
    padded = np.append(words, np.zeros(SEQUENCE, np.uint64))
    within = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
    left = np.repeat(sizes, sizes) - within
    first = (left >= SEQUENCE) | (within == 0)
    sums = np.zeros(int(first.sum()), np.uint64)
    at, left = np.flatnonzero(first), left[first]
    for i in range(SEQUENCE):
        sums += np.where(left > i, padded[at + i] * _PLACES[i], np.uint64(0))
    return words, bounds, mix(sums), np.searchsorted(at, bounds)


def _numbered(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sequence hashes that differ for each repetition within a row."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = values ^ mix(row)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    again = np.append(False, keys[1:] == keys[:-1])
    if not again.any():
        return values
    places = np.arange(len(keys))
    times = np.empty(len(keys), np.uint64)
    times[order] = places - np.maximum.accumulate(np.where(again, 0, places))
    return np.where(times > 0, mix(values + times), values)


def _sketches(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A row of ``ENTRIES`` hashes for each text; 0 where it has no words."""
    _, _, values, bounds = _sequences(data, rows)
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), ENTRIES), np.uint64)
    values = _numbered(values, bounds)
    for few in range(1, KEPT):  # all sequences of such a text are kept
        short = np.flatnonzero(sizes == few)
        whole = np.zeros(len(short), np.uint64)
        for i in range(few):
            whole = mix(whole + values[bounds[short] + i])
        out[short] = mix(whole[:, None] + _SEEDS)
    long = sizes >= KEPT
    values, sizes = values[np.repeat(long, sizes)], sizes[long]
    if not len(sizes):
        return out
    begin = np.cumsum(sizes) - sizes
    for n in range(ENTRIES):
        ranks = (values ^ _SEEDS[n]) * _FACTORS[n]
        kept = []
        for _ in range(KEPT):
            kept.append(np.flatnonzero(ranks == np.repeat(np.minimum.reduceat(ranks, begin), sizes)))
            ranks[kept[-1]] = _MAX
        entry = np.full(len(sizes), _SEEDS[n])
        for places in np.sort(np.stack(kept), axis=0):
            entry = mix(entry ^ values[places]) + np.uint64(1)
        out[long, n] = entry
    return out


def order_minhash(text: Column) -> Column:
    """The sketch of a text; an empty array for a text without words, or null."""

    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        found = [_sketches(data, rows) for _, data, rows in text_runs(texts)]
        found = np.concatenate(found) if found else np.zeros((0, ENTRIES), np.uint64)
        some = found[:, 0] != 0
        offsets = np.append(0, np.cumsum(some * ENTRIES))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found[some].ravel().view(np.int64)))

    return sketch(text)


def _aligned(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether so few words must change to turn one text into the other that 80% of the longer one stay."""
    longest = max(len(a), len(b))
    most = int((1 - SIMILARITY) * longest)
    a, b = a.tolist(), b.tolist()
    few = min(most, longest // 16 + 8)
    return distance_within(a, b, few) <= few or (few < most and distance_within(a, b, most) <= most)


def _links(texts: list[tuple[np.ndarray, np.ndarray]], part: np.ndarray, crossing: bool) -> list[tuple[int, int]]:
    """Enough links between similar texts, given as words and distinct sequences, to join all that are linked.

    With ``crossing``, only texts of different parts are compared.
    """
    sizes = np.array([len(s) for _, s in texts])
    values = np.concatenate([s for _, s in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group = np.arange(len(texts))
    links = []
    for n in range(1, len(texts)):
        own = texts[n][1]
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        count = high - low
        places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[places], minlength=len(texts))[:n]
        like = shared / (sizes[:n] + sizes[n] - shared)
        if crossing:
            like[part[:n] == part[n]] = 0
        for m in np.argsort(-like, kind="stable")[:int((like >= SIMILARITY).sum())]:
            if group[m] != group[n] and _aligned(texts[m][0], texts[n][0]):
                group[group == group[m]] = group[n]
                links.append((int(m), n))
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that are equal in ``entry``, ``p`` and ``q``."""

    def linked(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        keys, parts = table["key"].combine_chunks(), table["part"].to_numpy()
        texts = []
        for _, data, rows in text_runs(pa.chunked_array(table["text"]).combine_chunks()):
            words, w, values, s = _sequences(data, rows)
            texts += [(words[w[i]:w[i + 1]], np.unique(values[s[i]:s[i + 1]])) for i in range(len(rows) - 1)]
        pairs = []
        for low, high, crossing in zip(bounds[:-1], bounds[1:], table["p"].to_numpy()[bounds[:-1]] != table["q"].to_numpy()[bounds[:-1]]):
            pairs += [(low + m, low + n) for m, n in _links(texts[low:high], parts[low:high], crossing)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b))], ["a", "b"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not len(table):
            continue
        names = np.column_stack([table[c].to_numpy() for c in ("entry", "p", "q")])
        bounds = np.concatenate([[0], np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1])
        if len(bounds) > 1:
            yield linked(table, bounds)
        held = table.slice(bounds[-1])
    if held is not None and len(held):
        yield linked(held, np.array([0, len(held)]))


def near_duplicate_links(texts: DataFrame, sketches: DataFrame, spark: SparkSession) -> DataFrame:
    """Links ``(a, b)`` between the keys of similar texts, enough to join every group.

    ``texts`` has ``id``, ``key`` and ``text``; ``sketches`` has one row for each
    different text, with its ``key``, the ``id`` of one row that holds it and its ``sketch``.
    """
    entries = sketches.select("key", "id", F.explode(F.array_distinct("sketch")).alias("entry"))
    shared = (entries.groupBy("entry").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "key")).alias("y"))
              .where("n > 1").groupBy("n", "x", "y").agg(F.min("entry").alias("entry")))  # the same texts meet once
    parts = F.ceil(F.col("n") / PART).cast("int")
    members = entries.join(shared.select("entry", "n"), "entry").withColumn("part", F.pmod(F.xxhash64(F.lit(2), "key"), parts).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    members = materialize(members.select("entry", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "key", "id"), spark, "candidates")
    wanted = members.select("key", "id").distinct()
    texts, _ = split_by_keys(texts, wanted, ["id", "key"])  # most texts have no candidate and needn't be shuffled
    wanted = wanted.withColumnsRenamed({"key": "_key", "id": "_id"})
    held = (texts.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))).select("key", "text").dropDuplicates(["key"]))
    compared = members.join(held, "key").select("entry", "p", "q", "part", "key", "text")
    return compared.repartition("entry", "p", "q").sortWithinPartitions("entry", "p", "q", "key").mapInArrow(_compare, "a binary, b binary")


def text_key(text: Column) -> Column:
    """16 bytes that equal texts share; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def near_duplicates(docs: DataFrame, spark: SparkSession, text: str = "text", id: str = "doc_id") -> DataFrame:
    """For every document ``id``, its text's ``key`` and the document that its group keeps: ``kept_id``, ``kept_key``.

    A group keeps the smallest id. Equal texts are always in one group, and so
    are all empty and null ones. Null ids come last; rows may repeat.
    """
    texts = docs.select(F.col(id).alias("id"), text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    sketched = materialize(texts.select("id", "key", order_minhash(F.col("text")).alias("sketch")), spark, "sketches")
    one = sketched.groupBy("key").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    groups = components(near_duplicate_links(texts, one, spark), spark)
    rooted = (sketched.groupBy("key").agg(F.min("id").alias("id")).join(groups, F.col("key") == F.col("node"), "left")
              .select("key", "id", F.coalesce("root", "key").alias("root")))
    rooted = materialize(rooted, spark, "groups")
    kept = rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("key"))).alias("k"))
    kept = rooted.join(kept, "root").select("key", F.col("k.id").alias("kept_id"), F.col("k.key").alias("kept_key"))
    return sketched.select("id", "key").join(kept, "key")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group, named by the document that the group keeps."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), spark)
    return found.select(F.col("id").alias("doc_id"), F.col("kept_id").alias("group_id"), F.hex("key").alias("text_md5"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, unchanged, whatever other columns it has.

    Null and empty texts are one group. Of rows that are equal in id and text, one stays.
    """
    found = materialize(near_duplicates(docs, spark), spark, "duplicates")
    is_kept = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    times = found.groupBy("id", "key").agg(F.count("*").alias("n"), F.first(is_kept).alias("kept")).where("NOT kept OR n > 1")
    changed = materialize(times.select("id", "key", "kept"), spark, "changed")
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    possible, others = split_by_keys(whole, changed, ["id", "key"])
    changed = changed.withColumnsRenamed({"id": "_id", "key": "_key"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    single = possible.join(changed.where("kept"), same).dropDuplicates(["id", "key"])
    stay = others.select("doc").unionByName(possible.join(changed, same, "left_anti").select("doc")).unionByName(single.select("doc"))
    return stay.select("doc.*")
