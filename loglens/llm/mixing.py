"""Mix the documents of several sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed random order, repeated as
often as allowed. A copy's virtual finish time is the number of words its source
has sent up to and including it, divided by the source's target. Copies are
taken in order of that time until the budget for the whole mix is spent, so
every source advances at the rate its weight gives it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize

#: Weights of the sources in code point order, over and over.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words in the mix, as a share of the words in all documents.
BUDGET = 1.5
#: A document may be taken so many times.
REPEATS = 2
#: Ranges of virtual time in which the end of the budget is looked for.
TIME_RANGES = 4096
#: Rows of one source that are summed in order by one task, on average at most.
ROWS_IN_ORDER = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Words to take from each source: ``(source, total)`` gains ``target``.

    The budget (a share of all words) is dealt by weight. No target exceeds
    ``repeats`` times its source; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.select("source", "total", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"), (F.col("total") * repeats).alias("most"))
    # The sources that fill up first come first; one is full if an even share of what is left exceeds it.
    order = [(F.col("most") / F.col("weight")), F.col("source").asc_nulls_last()]
    ahead = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("total").over(everything) * budget - F.coalesce(F.sum("most").over(ahead), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest)).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    share = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return level.select("source", "total", F.when(F.col("full"), F.col("most")).otherwise(share * F.col("weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, spark: SparkSession, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS,
                seed: int = 17, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``, the times the mix takes each row.

    Existing columns of these names are replaced. A null source is a source of
    its own, ordered last. The order of a source depends on the seed, keys and
    texts only, so every run gives the same mix; rows equal in key and text are
    taken together. Texts without words have size 0. An empty table stays empty.
    """
    size = count_words(F.col(text))
    draw = F.xxhash64(F.lit(seed), F.col(key).cast("string"), F.col(text))
    queue = materialize(docs.select(F.col(source).alias("source"), size.alias("size"), draw.alias("draw")), spark, "mix-queue")
    totals = queue.groupBy("source").agg(F.sum("size").alias("total"))
    targets = materialize(source_targets(totals, weights, budget, repeats), spark, "mix-targets")

    stretches = queue.count() // ROWS_IN_ORDER + 1
    queue = queue.withColumn("stretch", F.floor((F.col("draw") / F.lit(2.0**64) + F.lit(0.5)) * stretches))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sent = (queue.groupBy("source", "stretch").agg(F.sum("size").alias("sent"))
            .withColumn("sent", F.coalesce(F.sum("sent").over(before), F.lit(0))))
    sent = sent.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sent = sent.select(F.col("source").alias("_source"), F.col("stretch").alias("_stretch"), "sent", "total", "target")
    in_order = Window.partitionBy("source", "stretch").orderBy("draw")
    through = (queue.withColumn("through", F.sum("size").over(in_order))
               .join(sent, F.col("source").eqNullSafe(F.col("_source")) & (F.col("stretch") == F.col("_stretch"))))
    finish = [F.when(F.col("target") > 0, (F.col("sent") + F.col("through") + F.col("total") * n) / F.col("target")).alias(f"finish{n}") for n in range(repeats)]
    timed = materialize(through.select("source", "size", "draw", *finish), spark, "mix-times")

    words = targets.agg(F.sum("target")).first()[0] or 0.0
    last = _end_of_budget(timed, repeats, words, TIME_RANGES + stretches)
    cuts = timed.groupBy("source").agg(*[F.max(F.when(F.col(f"finish{n}") <= F.lit(last), F.col("draw"))).alias(f"_cut{n}") for n in range(repeats)])
    plan = (cuts.withColumnRenamed("source", "_source")
            .join(targets, F.col("_source").eqNullSafe(F.col("source")))
            .select("_source", *[f"_cut{n}" for n in range(repeats)], F.col("total").alias("_total"), F.col("target").alias("_target")))
    plan = materialize(plan, spark, "mix-plan")
    added = {"size", "source_size", "target", "repeats"}
    taken = sum((F.when(F.col("_draw") <= F.col(f"_cut{n}"), 1).otherwise(0) for n in range(repeats)), F.lit(0))
    return (docs.withColumns({"_size": size, "_draw": draw}).join(plan, F.col(source).eqNullSafe(F.col("_source")))
            .select(*[F.col(c) for c in docs.columns if c not in added], F.col("_size").alias("size"), F.col("_total").alias("source_size"),
                    F.col("_target").alias("target"), taken.alias("repeats")))


def _end_of_budget(timed: DataFrame, repeats: int, budget: float, ranges: int) -> float:
    """The latest virtual time at which the copies finished so far fit the budget.

    Virtual time is cut into ranges; only the range in which the budget ends is
    sorted copy by copy.
    """
    copies = timed.select("size", F.explode(F.array(*[F.col(f"finish{n}") for n in range(repeats)])).alias("finish")).where("finish IS NOT NULL")
    copies = copies.withColumn("span", F.floor(F.col("finish") / (F.col("finish") + 1) * ranges))
    spans = copies.groupBy("span").agg(F.sum("size").alias("words"), F.max("finish").alias("latest"))
    end = (spans.withColumn("spent", F.sum("words").over(Window.orderBy("span")))
           .where(F.col("spent") > budget).orderBy("span").first())
    if end is None:
        return math.inf
    inside = (copies.where(F.col("span") == end["span"])
              .withColumn("spent", F.sum("size").over(Window.orderBy("finish")) + F.lit(end["spent"] - end["words"]))
              .where(F.col("spent") <= budget).agg(F.max("finish")).first()[0])
    if inside is None:
        inside = spans.where(F.col("span") < end["span"]).agg(F.max("latest")).first()[0]
    return -1.0 if inside is None else inside


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, spark).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns unchanged."""
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")
    return mix_sources(whole, spark).where("repeats > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("doc.*")
