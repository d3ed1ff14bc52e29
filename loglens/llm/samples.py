"""Bounded samples of texts to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, most: int, text: str = "text", key: str = "doc_id") -> list[str]:
    """Texts of ``most`` documents at most, drawn by a hash of their key, so every run draws the same.

    Keys are drawn first, so that only the texts wanted reach the driver. Rows without key or text are left out.
    """
    ids = docs.select(F.col(key).alias("_key")).where("_key IS NOT NULL").orderBy(F.xxhash64("_key"), "_key").limit(most)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_text IS NOT NULL").join(F.broadcast(ids.distinct()), "_key")
    return [r["_text"] for r in rows.orderBy("_key", "_text").limit(most).collect()]
