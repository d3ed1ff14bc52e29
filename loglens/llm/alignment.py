"""Which tokens of one tokenizer stand where another one has which: counts over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the two are linked. A first pass finds the different pairs of linked tokens. There
are few, whatever the corpus: the shorter token of a pair is an ending of
the longer one, so all vocabularies' bytes together bound their number. A minimal
perfect hash gives each pair a place of its own in a dense vector of counts. Tasks count
into such vectors, which are summed in a tree. A second pass aligns the
documents again and looks their links up.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.words import mix
from loglens.session import materialize

#: Documents tokenized at once, and bytes of tokens aligned at once; a longer document is taken whole.
RUN_ROWS, RUN_BYTES = 500, 1 << 19
#: Characters from which a text counts as long.
LONG = 100_000
#: How byte-level vocabularies cut texts into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Vectors of counts are summed by this many tasks, then by the next number, down to one.
TREE = (256, 16, 1)

RESULT = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for bytes: printable ones stand for themselves, the others follow from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers(NamedTuple):
    """Contents of the two tokenizers' files; tasks get these, so executors need not reach the files."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, piece_path: str) -> Tokenizers:
        with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())


class Loaded:
    """Both tokenizers and the bytes of each of their tokens."""

    def __init__(self, files: Tokenizers):
        content = json.loads(files.byte_level)
        special = {t["id"] for t in content["added_tokens"] if t["special"]}
        letters, vocabulary = _byte_letters(), content["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        merged = [vocabulary["".join(m)] for m in pairs]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        ranks = {bytes(letters[c] for c in entry): i for entry, i in vocabulary.items() if i not in special}
        self.files = files
        self.first = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.entries[i] = entry
        self.second = second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.pieces = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(second.get_piece_size())]
        self.entry_sizes, self.piece_sizes = (np.array([len(e) for e in table]) for table in (self.entries, self.pieces))
        self.kind = np.dtype(np.uint16 if max(len(self.entries), len(self.pieces)) <= 2**16 else np.uint32)

    @cached_property
    def long(self) -> Tokenizer:
        """Gives the same tokens as merging by rank, which is much faster but fails on very long runs of white space."""
        tokenizer = Tokenizer.from_str(self.files.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[np.ndarray]:
        """Tokens of both kinds of the text with a space before it; none if a tokenizer changes it."""
        if text:
            spaced = " " + text
            a = self.first.encode_ordinary(spaced) if len(text) < LONG else self.long.encode(spaced, add_special_tokens=False).ids
            b = self.second.encode(text, num_threads=1)  # adds the space itself
            if b"".join(map(self.entries.__getitem__, a)) == spaced.encode() == b"".join(map(self.pieces.__getitem__, b)):
                return [np.array(a, self.kind), np.array(b, self.kind)]
        return [np.zeros(0, self.kind)] * 2


@lru_cache(maxsize=2)
def _load(files: Tokenizers) -> Loaded:
    return Loaded(files)


def tokenize(docs: DataFrame, files: Tokenizers, text: str = "text", id: str = "doc_id") -> DataFrame:
    """For each document, its ``id`` and the tokens ``a`` and ``b`` of its text with a space before it.

    Tokens are kept as the bytes of an array. Both are empty for null and empty texts, and for those that a tokenizer changes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = _load(files)
        for batch in batches:
            for row in range(0, len(batch), RUN_ROWS):
                part = batch.slice(row, RUN_ROWS)
                found = [load.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array([x.tobytes() for x in own], pa.binary()) for own in zip(*found))], ["id", "a", "b"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, a binary, b binary")


class Alignment(NamedTuple):
    """Tokens of many documents, and the places of the linked ones among them."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray  # of documents, within a
    b_bounds: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray

    def pairs(self) -> np.ndarray:
        return self.a[self.a_links].astype(np.uint64) << np.uint64(32) | self.b[self.b_links].astype(np.uint64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts with about ``RUN_BYTES`` of tokens."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + RUN_BYTES, "right")))
            yield batch.slice(row, end - row)
            row = end


def align(batch: pa.RecordBatch, load: Loaded) -> Alignment:
    """Link the tokens ``a`` and ``b`` of each row that end at the same byte."""
    ids, bounds, ends = [], [], []
    for name, sizes in (("a", load.entry_sizes), ("b", load.piece_sizes)):
        rows = batch.column(name).to_pylist()
        ids.append(np.frombuffer(b"".join(rows), load.kind))
        bounds.append(np.append(0, np.cumsum([len(r) // load.kind.itemsize for r in rows])).astype(np.int64))
        ends.append(np.cumsum(sizes[ids[-1]]))
    # Both tokenizers give a document the same number of bytes, so ends of different documents never meet.
    at = np.searchsorted(ends[1], ends[0])
    a_links = np.flatnonzero(ends[1][at] == ends[0]) if len(at) else at
    return Alignment(*ids, *bounds, a_links, at[a_links])


class PairIndex:
    """A minimal perfect hash: each of ``n`` different keys has a place of its own from 0 to ``n - 1``.

    Level by level, keys that no other key meets in a table twice as large as
    their number are placed there; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.zeros(len(keys), np.uint64)
        left, placed = keys.astype(np.uint64), 0
        while len(left):
            at = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            place = placed + np.cumsum(alone) - 1
            fits = alone[at]
            self.keys[place[at[fits]]] = left[fits]
            self.levels.append((alone, place))
            left, placed = left[~fits], placed + int(fits.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(keys) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' places; -1 for keys that the index doesn't hold."""
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, place) in enumerate(self.levels):
            at = self._slots(keys[rest], level, len(alone))
            hit = alone[at]
            out[rest[hit]] = place[at[hit]]
            rest = rest[~hit]
            if not len(rest):
                break
        out[(out >= 0) & (self.keys[out] != keys)] = -1
        return out


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.column("counts"):
            counts = np.frombuffer(row.as_py(), np.int64)
            total = counts.copy() if total is None else total + counts
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def count_pairs(tokens: DataFrame, files: Tokenizers) -> tuple[PairIndex, np.ndarray]:
    """An index of all different pairs of linked tokens, and how often each is linked in ``tokens``."""

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = _load(files)
        seen = np.zeros(0, np.uint64)
        for batch in _parts(batches):
            seen = np.union1d(seen, align(batch, load).pairs())
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])

    tokens = tokens.select("a", "b")
    keys = tokens.mapInArrow(different, "pair bigint").distinct().toArrow()["pair"].to_numpy().view(np.uint64)
    index = PairIndex(np.sort(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = _load(files)
        counts = np.zeros(len(index.keys), np.int64)
        for batch in _parts(batches):
            counts += np.bincount(index.find(align(batch, load).pairs()), minlength=len(counts))
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    vectors = tokens.mapInArrow(count, "counts binary")
    for tasks in TREE:
        vectors = vectors.repartition(tasks).mapInArrow(_sum_vectors, "counts binary")
    total = vectors.first()
    return index, np.frombuffer(total["counts"], np.int64) if total else np.zeros(0, np.int64)


def _digits(entries: list[bytes], marks: str) -> np.ndarray:
    """Every id in decimal digits, followed by each of the marks."""
    return np.array([[f"{i}{m}".encode() for m in marks] for i in range(len(entries))])


def _describe(found: Alignment, a_digits: np.ndarray, b_digits: np.ndarray) -> Callable[[int], bytes]:
    """A function that writes a document's groups: ids of ``a``, then of ``b``, as in ``1,2|3;4|5,6``."""
    (a, b, a_bounds, b_bounds, a_links, b_links) = found
    a_last, b_last = np.zeros(len(a), int), np.zeros(len(b), int)
    a_last[a_links] = b_last[b_links] = 1
    # A token comes after all tokens of earlier groups, and b's after a's of the same group.
    a_places = np.arange(len(a)) + np.append(0, b_links + 1)[np.cumsum(a_last) - a_last]
    b_places = np.arange(len(b)) + (a_links + 1)[np.cumsum(b_last) - b_last]
    both = np.zeros(len(a) + len(b), max(a_digits.dtype, b_digits.dtype))
    both[a_places], both[b_places] = a_digits[a, a_last], b_digits[b, b_last]
    bounds = a_bounds + b_bounds
    return lambda row: both[bounds[row]:bounds[row + 1]].tobytes().translate(None, b"\0")[:-1]


def align_tokenizers(docs: DataFrame, spark: SparkSession, files: Tokenizers, text: str = "text", id: str = "doc_id") -> DataFrame:
    """For every document ``id``: its tokens, groups and links, and how usual the links are in all of ``docs``.

    ``n_best`` counts links to the token ``a`` that is linked most often with
    their ``b``; ``count_sum`` adds up how often the links' pairs occur in all documents.
    Documents without tokens (see :func:`tokenize`) have zeros and an empty ``groups_sha256``.
    Rows may repeat and count each time; ids aren't used and may be null.
    """
    tokens = materialize(tokenize(docs, files, text, id), spark, "tokens")
    index, counts = count_pairs(tokens, files)
    b_of = (index.keys & np.uint64(2**32 - 1)).astype(np.int64)
    highest = np.zeros(int(b_of.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b_of, counts)
    best = counts == highest[b_of]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = _load(files)
        a_digits, b_digits = _digits(load.entries, ",|"), _digits(load.pieces, ",;")
        for batch in _parts(batches):
            found = align(batch, load)
            places = index.find(found.pairs())
            links = np.searchsorted(found.a_links, found.a_bounds)
            n_links = np.diff(links)
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(x[places]))[links]) for x in (best, counts))
            describe = _describe(found, a_digits, b_digits)
            digests = [hashlib.sha256(describe(row)).hexdigest() if n else "" for row, n in enumerate(n_links)]
            # No token is empty, so a group has exactly one link: that of the tokens which end it.
            numbers = [np.diff(found.a_bounds), np.diff(found.b_bounds), n_links, n_links, n_best, count_sum]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, pa.int64()) for x in numbers), pa.array(digests, pa.string())],
                                             ["id", *(f.split()[0] for f in RESULT.split(", "))])

    return tokens.mapInArrow(look_up, f"id {dict(tokens.dtypes)['id']}, {RESULT}").withColumnRenamed("id", id)


def align_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in two vocabularies; ``tokenizers`` is their folder, TOKENIZER_DIR by default."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = Tokenizers.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), spark, files)
