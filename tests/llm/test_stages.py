import pytest
from pyspark.sql import functions as F

from loglens.llm import membership
from loglens.llm.membership import split_by_keys
from loglens.llm.mixing import mix_stage
from loglens.llm.near_duplicates import near_duplicate_stage

#: Columns that the stages use names like, made up for this test.
MORE = ["size", "target", "repeats", "source_size", "_size", "_id", "_key", "_words", "_row", "_bits", "id", "key", "doc"]


@pytest.fixture()
def docs(spark):
    """Groups of three near-copies, a repeated row, empty and null texts."""
    words = [[f"w{(7 * n + i) % 97}x{n}" for i in range(60)] for n in range(20)]
    rows = [(3 * n + k, " ".join(own[:-1] + [f"end{k}"]), "ab"[n % 2]) for n, own in enumerate(words) for k in range(3)]
    rows += [rows[0], (100, "", None), (101, None, "a"), (None, "text without a number", "b")]
    return spark.createDataFrame([(*r, *range(len(MORE))) for r in rows], f"doc_id bigint, text string, source string, {', '.join(f'`{c}` int' for c in MORE)}")


def kept_whole(found, docs):
    return found.columns == docs.columns and {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_one_near_copy_stays_with_all_its_columns(spark, docs, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = near_duplicate_stage(spark, docs, "")
        assert kept_whole(found, docs)
        assert sorted(-1 if r.doc_id is None else r.doc_id for r in found.collect()) == [-1, *range(0, 60, 3), 100]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_mix_keeps_columns_of_any_name(spark, docs):
    assert kept_whole(mix_stage(spark, docs, ""), docs)


@pytest.mark.parametrize("bits", [2**15, 2**24])
def test_rows_set_aside_hold_no_wanted_key(spark, monkeypatch, bits):
    monkeypatch.setattr(membership, "BITS", bits)
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    wanted = rows.where("a % 10 = 3 OR a IS NULL")
    possible, others = split_by_keys(rows, wanted, ["a", "b"])
    assert possible.count() + others.count() == 20_000
    assert others.where("a % 10 = 3 OR a IS NULL").count() == 0
    assert possible.count() <= 2001 * (1.01 if bits > 2**20 else 1.6)
