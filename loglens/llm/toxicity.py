"""Find toxic texts with a subsequence string-kernel support vector machine.

The kernel compares two strings by the runs of four letters that they share in
order, gaps allowed: one gap of up to two characters, or one character between
all letters. Gaps count less. So ``i.d.i.o.t`` and ``idxiot`` stay close to ``idiot``.
The machine is trained on short passages of labelled texts in the space spanned
by landmark words (Nystroem's method). Since the kernel is a sum over runs, the
trained machine folds into one table with a weight per run, and scoring a text
takes time in proportion to its length.

A text's score comes from its worst passage, so a long text is judged as a short one is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import text_runs

#: Labelled texts of each class that the machine is fitted on, at most.
TOXIC_TEXTS, CLEAN_TEXTS = 1500, 4500
#: Words that mark toxic texts, at most; the strongest of them are also learnt in disguise.
MARKS, DISGUISED = 192, 16
#: Landmarks: the strongest marks, their most telling pieces of four letters, and the most frequent clean words.
WORD_LANDMARKS, PIECE_LANDMARKS, CLEAN_LANDMARKS = 48, 160, 48
#: Characters of a passage.
PASSAGE = 16
#: Passages compared with the landmarks at once while fitting.
BLOCK = 2048
#: What a run counts for with no gap, with one character between letters, and with more.
DECAY = (1.0, 0.7, 0.5)
#: Rounds of choosing passages and training on them; what the errors of each kind of passage cost together.
ROUNDS, COST = 6, 2000.0

_SPACED = (2, 4, 6)
#: Where the second, third and fourth letter of a run may stand after the first, and what it counts for.
_STEPS = [((1, 2, 3), DECAY[0]), *[(tuple(i + gap * (i >= at) for i in (1, 2, 3)), DECAY[gap]) for gap in (1, 2) for at in (1, 2, 3)], (_SPACED, DECAY[2])]
_SPAN = 7
_LETTERS = 32
_RUNS = _LETTERS**4
_PAD = PASSAGE + _SPAN
#: 0 stands for the gap around a text, 1 to 26 for a-z in either case, 27 for white space, 28 for signs and digits, the rest for bytes of other letters.
_SPACE = 27
_CODE = np.full(256, 28, np.int32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[9:14] = _CODE[32] = _SPACE
_CODE[0xC0:] = 29
_CODE[0x80:0xC0] = 30 + np.arange(64) % 2


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every run of letters, and the line that turns a passage's sum into log-odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a null is an empty text."""
        best = [_passage_sums(data, rows, self.weights)[1] for _, data, rows in text_runs(texts, 1 << 19)]
        best = np.concatenate(best) if best else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.shift, -30, 30)))


def _padded(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes with a gap around each row that no run or passage spans; where each row's gap begins."""
    sizes = np.diff(rows)
    lengths = np.append(np.column_stack([np.full(len(sizes), _PAD), sizes]).ravel(), _PAD)
    codes = np.zeros(lengths.sum(), np.int32)
    codes[np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)] = _CODE[data]
    return codes, rows[:-1] + _PAD * np.arange(len(sizes))


def _runs(codes: np.ndarray, steps: tuple[int, int, int]) -> np.ndarray:
    """Number of the run of letters that starts at each place, along the last axis; 0 if its only gap holds white space."""
    n = codes.shape[-1] - _SPAN + 1
    number = codes[..., :n]
    for step in steps:
        number = number * _LETTERS + codes[..., step:step + n]
    for gap in set(range(1, steps[-1])) - set(steps) if steps != _SPACED else ():
        number = np.where(codes[..., gap:gap + n] == _SPACE, 0, number)
    return number


def _passage_sums(data: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the passage that starts at each padded position, and the most of each row."""
    codes, starts = _padded(data, rows)
    at = np.zeros(len(codes) + 1, np.float64)
    for steps, share in _STEPS:
        at[1:-_SPAN + 1] += weights[_runs(codes, steps)] * np.float32(share)
    np.cumsum(at, out=at)
    sums = at[PASSAGE:] - at[:-PASSAGE]
    return sums, np.maximum.reduceat(sums, starts)


@dataclass(frozen=True)
class _Landmarks:
    """Words as unit vectors over the runs of letters that any of them holds."""

    runs: np.ndarray  # numbers of these runs, ascending
    vectors: np.ndarray  # a row for each run, then one of zeros; a column for each word

    @classmethod
    def of(cls, words: list[str]) -> _Landmarks:
        found = []
        for word in words:
            codes = np.pad(_CODE[np.frombuffer(word.encode(), np.uint8)], (0, _SPAN))
            each = [(_runs(codes, steps)[:max(0, len(word.encode()) - steps[-1])], share) for steps, share in _STEPS]
            found.append((np.concatenate([runs for runs, _ in each]), np.repeat([share for _, share in each], [len(runs) for runs, _ in each])))
        runs = np.unique(np.concatenate([numbers for numbers, _ in found]))
        vectors = np.zeros((len(runs) + 1, len(words)), np.float32)
        for n, (numbers, shares) in enumerate(found):
            np.add.at(vectors[:, n], np.searchsorted(runs, numbers), shares)
        return cls(runs, vectors / np.maximum(np.sqrt((vectors**2).sum(0)), 1e-6))

    def kernel(self, passages: np.ndarray) -> np.ndarray:
        """Kernel between passages, given as rows of letter codes, and every landmark."""
        place = np.full(_RUNS, len(self.runs), np.int32)
        place[self.runs] = np.arange(len(self.runs))
        codes = np.pad(passages, ((0, 0), (0, _SPAN - 1)))
        out = np.zeros((len(passages), self.vectors.shape[1]), np.float32)
        for steps, share in _STEPS:
            for runs in place[_runs(codes, steps)].T:
                held = runs < len(self.runs)
                out[held] += self.vectors[runs[held]] * np.float32(share)
        return out

    def table(self, mix: np.ndarray) -> np.ndarray:
        """Weight of every run in a mix of the landmarks."""
        out = np.zeros(_RUNS, np.float32)
        out[self.runs] = self.vectors[:-1] @ mix
        return out


def _telling_words(texts: list[str], toxic: np.ndarray) -> tuple[dict[str, float], list[str]]:
    """Words that mark toxic texts beyond chance, strongest first, with that strength, and the most frequent clean words."""
    clean, bad = Counter(), Counter()
    for text, is_toxic in zip(texts, toxic):
        (bad if is_toxic else clean).update({w for w in text.lower().split() if 3 <= len(w) <= 24})
    share = toxic.mean()

    def surprise(word: str) -> float:
        """Log-likelihood ratio between the word's own share of toxic texts and that of all texts."""
        n, k = bad[word] + clean[word], bad[word]
        return k * np.log(k / n / share) + ((n - k) * np.log((n - k) / n / (1 - share)) if n > k else 0)

    least = np.log(len(bad) + 1) + 4
    marks = {w: surprise(w) for w, k in bad.items() if k > 2 and k > 0.8 * (k + clean[w])}
    marks = {w: x for w, x in marks.items() if x > least}
    return ({w: marks[w] for w in sorted(marks, key=lambda w: (-marks[w], w))[:MARKS]}, sorted(clean, key=lambda w: (-clean[w], w))[:CLEAN_LANDMARKS])


def _disguised(word: str) -> list[str]:
    """The word as it is, spaced out, and with a sign or a letter put in at each place."""
    cuts = [(word[:i], word[i:]) for i in range(1, len(word))]
    return [word, " ".join(word), ".".join(word), "-".join(word), *[a + x + b for a, b in cuts for x in ("-", "*", "x", a[-1], "..")]]


def _passage(text: str) -> np.ndarray:
    codes = _CODE[np.frombuffer(f" {text} ".encode()[:PASSAGE], np.uint8)]
    return np.pad(codes, (0, PASSAGE - len(codes)))


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method with shortened steps."""
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-6

    def loss(w: np.ndarray) -> float:
        return w @ keep @ w + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(40):
        active = y * (x @ w) < 1
        root = np.sqrt(cost[active])
        weighed = x[active]
        weighed *= root[:, None].astype(x.dtype)
        step = np.linalg.solve(keep + weighed.T @ weighed, weighed.T @ (root * y[active])) - w
        length = 1.0
        while (then := loss(w + length * step)) > now and length > 1e-4:
            length /= 2
        if then > now * (1 - 1e-5):
            break
        w, now = w + length * step, then
    return w


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the machine on texts and their labels.

    Labels belong to whole texts. The first passages held to be toxic are the
    words that mark toxic texts, plain and disguised. Each round adds from every
    toxic text the passage that looks worst so far, and from clean texts the ones
    most easily mistaken. Without texts of both classes, or words that tell them apart, nothing is toxic.
    """
    toxic = np.asarray(toxic, bool)
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(_RUNS, np.float32), 0.0, -5.0)
    marks, common = _telling_words(texts, toxic)
    if not marks:
        return ToxicityModel(np.zeros(_RUNS, np.float32), 0.0, -5.0)
    pieces = Counter()
    for word, strength in marks.items():
        pieces.update({f" {word} "[i:i + 4]: strength for i in range(len(word) - 1)})
    first = sorted(pieces, key=lambda x: (-pieces[x], x))[:PIECE_LANDMARKS]
    words = list(marks)[:WORD_LANDMARKS]
    landmarks = _Landmarks.of([*(f" {w} " for w in words + common), *first])
    values, vectors = np.linalg.eigh((landmarks.vectors.T @ landmarks.vectors).astype(float))
    kept = values > 1e-4 * values.max()
    root = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    weights = landmarks.table(np.repeat([1.0, -1.0, 0.0], [len(words), len(common), len(first)]))
    strength = np.array(list(marks.values())) / sum(marks.values())
    plain = np.stack([_passage(w) for w in marks])
    disguised = np.stack([_passage(v) for w in words[:DISGUISED] for v in _disguised(w)])
    column = pa.array(texts, pa.large_string())
    clean_passages = np.zeros((0, PASSAGE), np.int32)
    for _ in range(ROUNDS):
        worst, best = [], []
        for _, data, rows in text_runs(column, 1 << 19):
            sums, most = _passage_sums(data, rows, weights)
            codes, starts = _padded(data, rows)
            codes = np.concatenate([codes, np.zeros(_PAD, np.int32)])
            for n, start in enumerate(starts):
                end = starts[n + 1] if n + 1 < len(starts) else len(sums)
                at = start + int(np.argmax(sums[start:end]))
                worst.append(codes[at:at + PASSAGE].copy())  # a view would keep all codes
            best.append(most)
        worst, best = np.stack(worst), np.concatenate(best)
        clean_passages = np.unique(np.concatenate([clean_passages, worst[~toxic]]), axis=0)
        groups = [(worst[toxic], 1), (plain, 1), (disguised, 1), (clean_passages, -4)]
        y = np.concatenate([np.full(len(x), np.sign(share)) for x, share in groups])
        cost = np.concatenate([np.full(len(x), COST * abs(share) / max(1, len(x))) for x, share in groups])
        cost[len(worst[toxic]):][:len(plain)] = 2 * COST * strength
        passages = np.concatenate([x for x, _ in groups])
        x = np.ones((len(y), root.shape[1] + 1), np.float32)
        for at in range(0, len(y), BLOCK):
            x[at:at + BLOCK, :-1] = landmarks.kernel(passages[at:at + BLOCK]) @ root
        w = _support_vectors(x, y, cost)
        weights = landmarks.table(root @ w[:-1])
    best = np.concatenate([_passage_sums(data, rows, weights)[1] for _, data, rows in text_runs(column, 1 << 19)])
    # Most toxic texts hold several marks; one alone must do, so marks by themselves count as much as texts.
    alone = np.resize((landmarks.kernel(plain[:DISGUISED]) @ root) @ w[:-1], toxic.sum())
    slope, shift = _log_odds(np.concatenate([best, alone]), np.concatenate([toxic, np.ones(len(alone), bool)]))
    return ToxicityModel(weights, slope, shift)


def _log_odds(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit log-odds as a line in the sums (Platt's method, with his softened targets)."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([sums, np.ones(len(sums))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def held_out(key: Column) -> Column:
    """True for the fifth of the keys from which no label is ever learnt."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Fit on a fixed random sample of the labelled documents that aren't held out.

    At most ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` documents of each class reach the driver. Rows without key or label are left out.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col(key))).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    order = [F.xxhash64("_key"), "_key", "_label"]
    chosen = usable.where("_label = 1").orderBy(*order).limit(TOXIC_TEXTS).union(usable.where("_label = 0").orderBy(*order).limit(CLEAN_TEXTS))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_text IS NOT NULL")
            .join(F.broadcast(chosen.dropDuplicates(["_key"])), "_key").select("_key", "_text", "_label"))
    rows = rows.orderBy("_key", "_text").limit(TOXIC_TEXTS + CLEAN_TEXTS).collect()
    return fit([r["_text"] for r in rows], np.array([r["_label"] == 1 for r in rows], bool))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the verdict at 0.5 and whether its label was held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't toxic, unchanged."""
    model = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)
