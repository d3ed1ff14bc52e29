"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice and its parts are put into another order, with a mark before
each. One regular expression matches the whole text as repeated units and keeps
where each of them ends, which gives the number of units and both cuts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: A unit that may be cut off: one code point. ``\X`` would keep letters and their accents together.
CODE_POINT = "."
#: Units matched at once. The match keeps about 110 bytes for each, so longer texts are matched in stretches.
STRETCH = 1_000_000

FIELDS = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def unit_ends(text: str, units: regex.Pattern) -> np.ndarray | None:
    """Where each unit of the text ends; None if the text doesn't consist of units."""
    if len(text) <= STRETCH:
        found = units.fullmatch(text)
        return None if found is None else np.array(found.ends(1), np.int64)
    ends, at = [], 0
    while at < len(text):
        found = units.match(text, at)
        if found.end() == at:
            return None
        ends.append(np.array(found.ends(1), np.int64))
        at = found.end()
    return np.concatenate(ends)


def fill_in_middle(text: Column, key: Column, unit: str = CODE_POINT, marks: tuple[str, str, str] = MARKS, seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """The rearranged text with its number of units and the sizes of its parts, as a struct of ``FIELDS``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for a text left as it is: a share of all texts, empty ones, and those that hold a mark or
    don't consist of units (their ``n`` is null). Cuts and form follow from ``seed`` and ``key``
    alone, so a rerun gives the same. A null text or key counts as empty.
    """
    if any(a[0] in b[1:] for a in marks for b in marks) or len(set(marks)) < 3:
        raise ValueError("marks must differ, and start with characters that occur nowhere else in them")
    prefix_mark, suffix_mark, middle_mark = marks

    def arrange(text: str, draw: str, units: regex.Pattern) -> tuple:
        ends = unit_ends(text, units)
        if ends is None:
            return None, "plain", None, None, text
        n = len(ends)
        one, two, keep, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or keep % 100 >= 100 - plain_percent or any(m in text for m in marks):
            return n, "plain", None, None, text
        low, high = sorted((one % (n + 1), two % (n + 1)))
        low, high = (int(ends[i - 1]) if i else 0 for i in (low, high))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if order % 100 < suffix_first_percent:
            return n, "spm", low, high - low, f"{suffix_mark}{suffix}{prefix_mark}{prefix}{middle_mark}{middle}"
        return n, "psm", low, high - low, f"{prefix_mark}{prefix}{suffix_mark}{suffix}{middle_mark}{middle}"

    @F.arrow_udf(FIELDS)
    def arranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit}){{0,{STRETCH}}}", regex.DOTALL)
        rows = [arrange(t.as_py(), d.as_py(), units) for t, d in zip(texts, draws)]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return arranged(F.coalesce(text, F.lit("")), draw)


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`."""
    prefix_mark, suffix_mark, middle_mark = (F.lit(m) for m in marks)

    def after(mark: Column) -> Column:
        return F.split_part(output, mark, F.lit(2))

    both = F.split_part(after(suffix_mark), F.when(form == "spm", prefix_mark).otherwise(middle_mark), F.lit(1))
    prefix = F.split_part(after(prefix_mark), F.when(form == "spm", middle_mark).otherwise(suffix_mark), F.lit(1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, after(middle_mark), both))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged, with checksums of the result and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
