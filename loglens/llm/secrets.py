"""Find secrets in texts by fixed patterns and by character Markov models.

Passwords after a keyword, access keys and long hexadecimal strings have a known form.
Other secrets are only random-looking: two Markov models of characters, one of random
strings and one of ordinary identifiers, tell how much likelier each stretch of a
token is to be random, so ordinary text around a secret doesn't hide it. Both are trained from labelled samples: tokens of the corpus, and
strings found by the fixed patterns or drawn at random.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.samples import sample_texts
from loglens.llm.words import byte_set, find_words, text_runs

KINDS = ("assign", "access", "hex", "random")
#: What each kind looks like; only the keyword's letters may be in either case.
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Shortest value after a keyword, access key, hexadecimal string, and stretch that the models find.
LEAST = {"assign": 8, "access": 16, "hex": 32, "random": 20}
#: A stretch is a secret if it is so much likelier random than ordinary: in total, and for each character (natural logarithms).
LEAST_RATIO, LEAST_RATE = 15.0, 0.6
#: Documents that samples are taken from, and random strings drawn, for training.
SAMPLE_TEXTS, DRAWN = 1000, 3000

_TOKEN = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x2B, 0x2B), (0x2F, 0x2F), (0x5F, 0x5F), (0x3D, 0x3D), (0x2D, 0x2D))
_SIGNS = byte_set((0x3A, 0x3A), (0x3D, 0x3D))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every secret of a fixed form."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST["access"]]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= LEAST["hex"]]
    return sorted(found)


def _transitions(samples: list[str]) -> np.ndarray:
    """Log-probability of each character after each other one; unseen pairs keep a small share."""
    counts = np.full((128, 128), 0.05)
    for sample in samples:
        codes = np.frombuffer(sample.encode("ascii", "ignore"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    used = np.flatnonzero(_TOKEN[:128])
    return np.log(counts / counts[:, used].sum(1, keepdims=True))


def train(secrets: list[str], ordinary: list[str]) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring characters."""
    return (_transitions(secrets) - _transitions(ordinary)).astype(np.float32)


def sample_strings(texts: list[str], seed: int = 5) -> tuple[list[str], list[str]]:
    """Labelled samples: secrets found by form or drawn at random, and ordinary identifiers made of the texts' words."""
    draw = random.Random(seed)
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.hexdigits[:16], string.ascii_uppercase + string.digits)
    secrets = ["".join(draw.choices(draw.choice(alphabets), k=32)) for _ in range(DRAWN)]
    ordinary = []
    for text in texts:
        known = known_secrets(text)
        secrets += [text[start:end] for start, kind, end in known if kind]
        secrets += [m[2] for m in ASSIGN.finditer(text) if len(m[2]) >= 16]
        words = [w for w in re.findall(r"[A-Za-z]{2,}", text) if len(w) < 40]
        for i in range(0, len(words) - 3, 3):
            a, b, c = words[i:i + 3]
            ordinary += [a + b, f"{a}_{b}_{c}".lower(), f"{a}-{b}/{c}".lower(), a.lower() + b.title() + c.title(), f"{a}_{b}".upper(), f"{a}{draw.randrange(2100)}"]
    return secrets, ordinary


def _highest(ratios: np.ndarray) -> tuple[int, int]:
    """Start and end of the long enough stretch of characters whose pairs have the highest sum."""
    sums = np.append(0, np.cumsum(ratios, dtype=np.float64))
    pairs = LEAST["random"] - 1
    last = int((sums[pairs:] - np.minimum.accumulate(sums[:-pairs])).argmax())
    return int(sums[:last + 1].argmin()), last + pairs + 1


def random_stretches(ratios: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the random-looking stretches of a token, from the ratio of each pair of neighbouring characters.

    The stretch with the highest sum is judged first, then what is left on either side of it. If ordinary text
    between secrets thins it out, the stretch that exceeds ``LEAST_RATE`` the most is judged instead.
    """
    found, parts = [], [(0, len(ratios) + 1)]
    while parts:
        low, high = parts.pop()
        if high - low < LEAST["random"]:
            continue
        part = ratios[low:high - 1]
        for less in (0, LEAST_RATE):
            start, end = _highest(part - less)
            total = part[start:end - 1].sum()
            if total < LEAST_RATIO and not less:
                break
            if total >= max(LEAST_RATIO, LEAST_RATE * (end - start)):
                found.append((low + start, low + end))
                break
        if total >= LEAST_RATIO or less:
            parts += [(low, low + start), (low + end, high)]
    return sorted(found)


def find_secrets(text: Column, ratios: np.ndarray) -> Column:
    """All secrets of a text as structs ``kind``, ``start``, ``end`` (code points, end exclusive), by start, then kind.

    A null text has none. Random stretches that overlap a secret of a fixed form aren't reported again.
    """

    def in_text(text: str, judged: bool) -> list[tuple[int, int, int]]:
        found = known_secrets(text)
        if judged:
            for m in re.finditer(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST["random"], text):
                codes = np.frombuffer(m[0].encode(), np.uint8)
                for start, end in random_stretches(ratios[codes[:-1], codes[1:]]):
                    start, end = m.start() + start, m.start() + end
                    if not any(s < end and start < e for s, _, e in found):
                        found.append((start, 3, end))
        return sorted(found)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def search(texts: pa.Array) -> pa.Array:
        sizes, spans = [], []
        for _, data, rows in text_runs(texts):
            # Only texts with a long enough token or a sign of assignment are looked at closely.
            starts, ends = find_words(data, rows, _TOKEN)
            size = ends - starts
            long = np.zeros(len(rows) - 1, bool)
            long[np.searchsorted(rows, starts[size >= LEAST["random"]], "right") - 1] = True
            close = long.copy()
            close[np.searchsorted(rows, starts[size >= LEAST["access"]], "right") - 1] = True
            close[np.searchsorted(rows, np.flatnonzero(_SIGNS[data]), "right") - 1] = True
            for n in range(len(rows) - 1):
                found = in_text(bytes(data[rows[n]:rows[n + 1]]).decode("utf-8", "replace"), bool(long[n])) if close[n] else []
                sizes.append(len(found))
                spans += found
        columns = [pa.array([KINDS[k] for _, k, _ in spans], pa.string()), pa.array([s for s, _, _ in spans], pa.int32()), pa.array([e for _, _, e in spans], pa.int32())]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes, dtype=np.int64)), pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))

    return search(text)


def train_on(docs: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Train on strings from a fixed random sample of ``SAMPLE_TEXTS`` documents."""
    return train(*sample_strings(sample_texts(docs, SAMPLE_TEXTS, text, key)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by form, all spans, and a digest of those of a fixed form."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", find_secrets(F.col("text"), train_on(docs)).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS[:3]], F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), count("random"))
