import hashlib

import pytest
from pyspark.sql import functions as F

from loglens.llm import infilling
from loglens.llm.infilling import fill_in_middle, infill_documents, restore

#: Made-up texts: marks inside, letters beyond 16 bits, lines, repeats, null and empty.
TEXTS = ["plain words here", "a <P> inside", "line\nbreak\r\n", "é😀漢字 " * 7, "<", "<P", "", None, "same", "same", "x" * 3000]


def brute_force(key, text):
    text = text or ""
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(h[i * 8:i * 8 + 8], 16) for i in range(4)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:low], text[low:high], text[high:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def table(spark, rows=300):
    return spark.createDataFrame([(i, TEXTS[i % len(TEXTS)], "kept") for i in range(rows)], "doc_id bigint, text string, output string")


def test_documents_equal_brute_force(spark, scratch):
    table(spark).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in infill_documents(spark, scratch).collect()}

    def digest(x):
        return hashlib.sha256(x.encode()).hexdigest()

    for i in range(300):
        *numbers, output = brute_force(i, TEXTS[i % len(TEXTS)])
        assert found[i] == (*numbers, digest(output), digest(TEXTS[i % len(TEXTS)] or "")), i
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}


def test_long_texts_are_matched_in_stretches(spark, monkeypatch):
    import regex

    units = regex.compile("(.){0,7}", regex.DOTALL)
    monkeypatch.setattr(infilling, "STRETCH", 7)
    assert infilling.unit_ends("é" * 50, units).tolist() == list(range(1, 51))
    long = spark.createDataFrame([(5, "ab😀 " * 600_000)], "doc_id bigint, text string")
    row = long.select(fill_in_middle(F.col("text"), F.col("doc_id")).alias("f"), "text").select(
        "f.n", (restore(F.col("f.output"), F.col("f.form")) == F.col("text")).alias("same")).first()
    assert (row.n, row.same) == (2_400_000, True)


def test_cuts_never_part_a_unit(spark):
    text = F.lit("éá" * 10)  # accents that follow their letters
    rows = spark.range(200).select(fill_in_middle(text, F.col("id"), unit=r"\X", plain_percent=0).alias("f")).select("f.*").collect()
    assert {r.n for r in rows} == {20}
    assert all(r.prefix_chars % 2 == 0 and r.middle_chars % 2 == 0 for r in rows)
    digits = spark.range(1).select(fill_in_middle(F.lit("12a"), F.lit(None), unit="[0-9]").alias("f")).select("f.*").first()
    assert tuple(digits) == (None, "plain", None, None, "12a")


def test_marks_must_be_unmistakable(spark):
    with pytest.raises(ValueError):
        fill_in_middle(F.lit("x"), F.lit(1), marks=("<<", "<S>", "<M>"))
    assert fill_in_middle and table(spark, 0).select(fill_in_middle(F.col("text"), F.col("doc_id"))).collect() == []
