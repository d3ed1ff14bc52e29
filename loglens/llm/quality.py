"""Judge documents by a learnt decision list over plain text statistics.

Sequential covering learns one rule after another from labelled documents: a rule
is a conjunction of thresholds, grown on one part of the sample and pruned on
another. The list becomes a single Spark CASE expression, and the statistics are
Spark functions, so no document leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.toxicity import held_out

#: Labelled documents that rules are learnt from, at most.
SAMPLE = 8000
#: Thresholds tried for a feature, conditions in a rule, and rules in the list, at most.
THRESHOLDS, CONDITIONS, RULES = 48, 3, 12
#: A rule must be right this often on documents that it wasn't grown on.
PRECISION = 0.85
#: A text fails at once with fewer words, or if a larger share (in percent) stands in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ("n_words", "word_length", "symbols", "duplicate_lines", "repeated", "capitals", "marks")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_capitals`` and ``n_marks``.

    Existing columns of these names are replaced. Words are separated by ASCII
    white space; a null text has none. ``n_repeat_words`` counts the words inside
    three-word windows that occur more than once.
    """
    names = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"}
    own = [F.col(c) for c in docs.columns if c not in names]
    whole = F.coalesce(F.col(text), F.lit(""))
    words, size = F.col("_words"), F.size("_words")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*own, F.array_remove(F.split(whole, SPACE), "").alias("_words"), lines.alias("_lines"),
                        *[F.regexp_count(whole, F.lit(p)).cast("long").alias(n) for n, p in (("n_symbols", r"[#*$%&|<>]"), ("n_capitals", r"\p{Lu}"), ("n_marks", "[!?]"))])

    # One number for each window: its hash, with the last digits (to base n_words) replaced by its place.
    hashes = F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.shiftright(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), 1))
    windows = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, size.cast("long")) + i))
    counted = split.select(*own, "n_symbols", "n_capitals", "n_marks", size.cast("long").alias("n_words"),
                           F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                           (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                           F.when(size >= 4, windows).otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    keys, n = F.col("_windows"), F.col("n_words")

    def alike(x: Column, other: Column) -> Column:
        return F.coalesce(x - F.pmod(x, n) == other - F.pmod(other, n), F.lit(False))

    twice = F.filter(keys, lambda x, k: alike(x, F.get(keys, k + 1)) | alike(x, F.get(keys, k - 1)))
    places = F.sort_array(F.transform(twice, lambda x: F.pmod(x, n)))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    inside = F.aggregate(places, start, lambda a, p: F.struct((a["words"] + p + 3 - F.greatest(a["end"], p)).alias("words"), (p + 3).alias("end")), lambda a: a["words"])
    return counted.select(*own, "n_words", "word_chars", "n_symbols", "n_dup_lines", inside.alias("n_repeat_words"), "n_capitals", "n_marks")


def features() -> dict[str, Column]:
    """What rules may ask about, for rows with statistics."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"n_words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
            "duplicate_lines": F.col("n_dup_lines").cast("double"), "repeated": F.col("n_repeat_words") / words, "capitals": F.col("n_capitals") / chars,
            "marks": F.col("n_marks") / words}


@dataclass(frozen=True)
class Condition:
    """``feature`` is above (or not above) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, FEATURES.index(self.feature)] > self.threshold) == self.above

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule]) if rule else np.ones(len(x), bool)


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition that gains most information (FOIL's measure) until the rule makes no mistake."""
    rule: Rule = ()
    while len(rule) < CONDITIONS and not bad.all():
        before, best, gain = np.log2(bad.mean()), None, 1e-9
        for f, name in enumerate(FEATURES):
            for threshold in np.unique(np.quantile(x[:, f], np.linspace(0, 1, THRESHOLDS + 1)[:-1])):
                for above in (True, False):
                    held = (x[:, f] > threshold) == above
                    hits = bad[held].sum()
                    if hits and not held.all() and (found := hits * (np.log2(hits / held.sum()) - before)) > gain:
                        best, gain = Condition(name, above, float(threshold)), found
        if best is None:
            break
        held = best.holds(x)
        values = x[:, FEATURES.index(best.feature)]
        over = values > best.threshold  # the threshold goes half way to the next value
        best = Condition(best.feature, best.above, float((values[over].min() + values[~over].max()) / 2))
        rule = (*(c for c in rule if (c.feature, c.above) != (best.feature, best.above)), best)
        x, bad = x[held], bad[held]
    return rule


def learn(x: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Rules that tell bad documents, in the order in which they were found; none without bad and good examples."""
    rules: list[Rule] = []
    part = np.arange(len(x)) % 3 == 0
    while len(rules) < RULES and bad[~part].any() and bad[part].any() and not bad.all():
        rule = _grow(x[~part], bad[~part])

        def worth(n: int) -> float:
            held = _covered(rule[:n], x[part])
            return (2 * bad[part][held].sum() - held.sum()) / (held.sum() + 1)

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        held = _covered(rule, x)
        checked = held & part
        if not rule or bad[checked].sum() < 3 or bad[checked].mean() < PRECISION:
            break
        rules.append(rule)
        x, bad, part = x[~held], bad[~held], part[~held]
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one expression: false if any rule holds, asked in order, else true."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        held = rule[0].column()
        for condition in rule[1:]:
            held &= condition.column()
        verdict = verdict.when(held, False)
    return verdict.otherwise(True)


def learn_from(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> list[Rule]:
    """Learn from a fixed random sample of at most ``SAMPLE`` labelled documents that aren't held out."""
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col(key))).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    chosen = usable.orderBy(F.xxhash64("_key"), "_key", "_label").limit(SAMPLE).dropDuplicates(["_key"])
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
    asked = features()
    rows = with_statistics(texts).select("_key", "_label", *[asked[name].alias(name) for name in FEATURES]).collect()
    rows.sort()
    x = np.array([r[2:] for r in rows], float).reshape(-1, len(FEATURES))
    return learn(x, np.array([r[1] == 0 for r in rows], bool))


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and ``kept``."""
    counted = with_statistics(docs, text)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keeps(rules))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is worth keeping."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rules = learn_from(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
