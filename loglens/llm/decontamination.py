"""Find benchmark passages in a corpus with a distributed positional inverted index.

Every document's postings, the places of each word that the benchmark uses, are
written once. A phrase is then looked up from its rarest word outwards: the
postings of that word give the places where the phrase could start, and each
further word, next rarest first, strikes out the places that it doesn't fit.
Documents never leave their partition, and the benchmark is taken in blocks of
bounded size, each against the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import byte_set, find_words, hash_words, text_runs
from loglens.session import materialize

#: Words of a phrase; a shorter item is one phrase.
PHRASE = 10
#: In a near match each word may stand so many places off.
SLACK = 2
#: Words of benchmark text looked up in one pass over the corpus.
BLOCK_WORDS = 200_000
#: Words of documents searched at once within a task.
RUN_WORDS = 1 << 19

#: Digits, letters and everything outside ASCII make words; A-Z count as a-z.
_INSIDE = ~byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_POSTINGS = "struct<n_words: bigint, terms: array<int>, places: array<int>>"
_MATCHES = "struct<spans: array<struct<start: int, end: int>>, items: array<string>, near: array<string>>"


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each row's words begin and end among them."""
    starts, ends = find_words(data, rows, _INSIDE)
    return hash_words(_LOWER[data], starts, ends), np.searchsorted(starts, rows)


@dataclass(frozen=True)
class Phrases:
    """The phrases of one block of items, as numbers of words in its vocabulary."""

    vocabulary: np.ndarray  # word hashes, ascending
    groups: list[tuple[np.ndarray, np.ndarray]]  # phrases of one length, a row each, and their items
    items: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, str]]) -> Phrases:
        names = sorted({name for name, _ in items})
        number = {name: n for n, name in enumerate(names)}
        column = pa.array([text for _, text in items], pa.large_string())
        found, owners = [], []
        for row, data, rows in text_runs(column):
            words, bounds = _words(data, rows)
            for n in range(len(rows) - 1):
                found.append(words[bounds[n]:bounds[n + 1]])
                owners.append(number[items[row + n][0]])
        vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        by_length: dict[int, list] = {}
        for words, owner in zip(found, owners):
            if len(words):
                size = min(PHRASE, len(words))
                phrases = np.lib.stride_tricks.sliding_window_view(np.searchsorted(vocabulary, words), size)
                by_length.setdefault(size, []).append((phrases, np.full(len(phrases), owner)))
        return cls(vocabulary, [(np.concatenate([p for p, _ in x]), np.concatenate([o for _, o in x])) for x in by_length.values()], names)


def postings(text: Column, phrases: Phrases) -> Column:
    """Number of words of a text, and where the vocabulary's words stand in it, by word and place."""
    vocabulary = phrases.vocabulary

    @F.arrow_udf(_POSTINGS)
    def index(texts: pa.Array) -> pa.Array:
        counts, sizes, terms, places = [], [], [], []
        for _, data, rows in text_runs(texts):
            words, bounds = _words(data, rows)
            term = np.searchsorted(vocabulary, words)
            known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == words) if len(vocabulary) else np.zeros(0, int)
            row = np.searchsorted(bounds, known, "right") - 1
            order = np.argsort(row * len(vocabulary) + term[known], kind="stable")
            counts.append(np.diff(bounds))
            sizes.append(np.bincount(row, minlength=len(rows) - 1))
            terms.append(term[known][order].astype(np.int32))
            places.append((known - bounds[row])[order].astype(np.int32))
        if not counts:
            counts, sizes, terms, places = [[np.zeros(0, np.int32)]] * 4
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(terms))),
             pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(places)))], ["n_words", "terms", "places"])

    return index(text)


def _term_counts(index: DataFrame, size: int) -> np.ndarray:
    """How often each word of the vocabulary occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(size, np.int64)
    for row in index.select("terms").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return counts


def _by_rarest(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each phrase's words, rarest first; phrases ordered by their rarest word; where each word's phrases begin in that order."""
    order = np.argsort(counts[phrases], axis=1, kind="stable")
    rarest = phrases[np.arange(len(phrases)), order[:, 0]]
    by_rarest = np.argsort(rarest, kind="stable")
    return order, by_rarest, np.searchsorted(rarest[by_rarest], np.arange(len(counts) + 1))


def _look_up(text: np.ndarray, phrases: np.ndarray, listed: tuple[np.ndarray, np.ndarray, np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases, ``listed`` by their rarest word, that are found in a text of word numbers (-1: not in the vocabulary), and where each starts.

    ``text`` begins and ends with more unknown words than a phrase and the slack span.
    """
    order, by_rarest, first = listed
    wanted = np.diff(first)
    places = np.flatnonzero((text >= 0) & (wanted[text] > 0))
    n = wanted[text[places]]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    phrase = by_rarest[np.repeat(first[text[places]], n) + within]
    start = np.repeat(places, n) - order[phrase, 0]
    for k in range(1, phrases.shape[1]):
        at = order[phrase, k]
        word = phrases[phrase, at]
        fits = reduce(np.logical_or, [text[start + at + off] == word for off in range(-slack, slack + 1)])
        phrase, start = phrase[fits], start[fits]
    return phrase, start


def _matches(phrases: Phrases, counts: np.ndarray):
    """Column function from postings to the stretches and items found in each document."""
    margin = PHRASE + SLACK + 1
    names = pa.array(phrases.items, pa.string())

    def listed(pairs: np.ndarray, rows: int) -> pa.Array:
        """Names of the items in each row, from numbers ``row * items + item``."""
        row, item = np.divmod(np.unique(pairs), max(1, len(phrases.items)))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names.take(pa.array(item)))

    def find(sizes: np.ndarray, terms: pa.Array, places: pa.Array, groups: list[tuple]) -> pa.Array:
        begin = np.cumsum(sizes + margin) - sizes
        text = np.full(int(sizes.sum()) + margin * (len(sizes) + 1), -1, np.int32)
        held = np.diff(terms.offsets.to_numpy())
        text[np.repeat(begin, held) + places.flatten().to_numpy()] = terms.flatten().to_numpy()
        edge = np.zeros(len(text) + 1, np.int32)
        exact, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for group, owners, by_rarest in groups:
            for slack, found in ((0, exact), (SLACK, near)):
                phrase, start = _look_up(text, group, by_rarest, slack)
                row = np.searchsorted(begin, start + (slack and group.shape[1] // 2), "right") - 1
                found.append(np.maximum(row, 0) * len(phrases.items) + owners[phrase])
                if not slack:
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + group.shape[1], -1)
        covered = np.concatenate([[False], np.cumsum(edge) > 0])
        starts = np.flatnonzero(covered[1:] & ~covered[:-1])
        ends = np.flatnonzero(~covered[1:] & covered[:-1])
        row = np.searchsorted(begin, starts, "right") - 1
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(sizes)))])
        spans = pa.StructArray.from_arrays([pa.array((x - begin[row]).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
        exact, near = np.concatenate(exact), np.concatenate(near)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), listed(exact, len(sizes)), listed(np.setdiff1d(near, exact), len(sizes))],
            ["spans", "items", "near"])

    @F.arrow_udf(_MATCHES)
    def search(n_words: pa.Array, terms: pa.Array, places: pa.Array) -> pa.Array:
        sizes = n_words.to_numpy(zero_copy_only=False)
        groups = [(group, owners, _by_rarest(group, counts)) for group, owners in phrases.groups]
        run = np.cumsum(sizes) // RUN_WORDS  # a document of more words is a run of its own, or with few others
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(sizes)]])
        return pa.concat_arrays([find(sizes[a:b], terms.slice(a, b - a), places.slice(a, b - a), groups) for a, b in zip(bounds[:-1], bounds[1:])])

    return search("n_words", "terms", "places")


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, str]]]:
    block, words = [], 0
    for row in items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        block.append((row[0], row[1]))
        words += row[1].count(" ") + 1
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block


def find_items(docs: DataFrame, items: DataFrame, spark: SparkSession, text: str = "text", key: str = "doc_id",
               item_key: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Look every item up in every document.

    Returns ``(words, matches)``. ``words`` has ``_key``, ``_text`` (a hash) and
    ``n_words`` for every document; ``matches`` has, for each such pair with a
    match, ``spans`` (stretches of words inside exact phrases, by block of
    items), ``items`` and ``near`` (items found only with words out of place).
    Null texts have no words; an item without a name is named by the empty string.
    """
    keys = [F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("_text")]
    words, found = None, []
    for block in _blocks(items, item_key, item_text):
        phrases = Phrases.of(block)
        index = materialize(docs.select(*keys, postings(F.col(text), phrases).alias("_p")).select("_key", "_text", "_p.*"), spark, "postings")
        words = words or index.select("_key", "_text", "n_words")
        counts = _term_counts(index, len(phrases.vocabulary))
        matches = index.select("_key", "_text", _matches(phrases, counts).alias("_m")).select("_key", "_text", "_m.*")
        found.append(matches.where("size(items) > 0 OR size(near) > 0"))
    merged = reduce(DataFrame.unionByName, found).groupBy("_key", "_text").agg(
        *[F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items", "near")])
    return words, materialize(merged, spark, "matches")


def _covered(spans: Column) -> Column:
    """Number of words in the union of stretches."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda a, x: F.struct(
        (a["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("words"),
        F.greatest(a["end"], x["end"]).alias("end")), lambda a: a["words"])


def find_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark phrases, and which items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    words, matches = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), spark)
    matches = matches.select(F.col("_key").alias("_k"), F.col("_text").alias("_t"), _covered(F.col("spans")).alias("n_hit"),
                             F.array_sort(F.array_distinct("items")).alias("items"), F.array_sort(F.array_distinct("near")).alias("near"))
    joined = words.join(matches, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_text") == F.col("_t")), "left")
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        F.col("_key").alias("doc_id"), "n_words", hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near_items"))


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no phrase of the benchmark, unchanged."""
    _, matches = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), spark)
    hit = matches.where("size(items) > 0").select("_key", "_text")
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_key"]) & (F.xxhash64(docs["text"]) == hit["_text"]), "left_anti")
