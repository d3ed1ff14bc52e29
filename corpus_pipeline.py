"""Prepare a document corpus for training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, the rest are mixed to the sources'
target weights, and the mix is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm.decontamination import decontamination_stage
from loglens.llm.mixing import mix_stage
from loglens.llm.near_duplicates import near_duplicate_stage
from loglens.llm.sharding import shard_stage
from loglens.llm.toxicity import toxicity_stage
from loglens.session import materialize

#: Name and function of each stage. A function takes (spark, docs, data_dir) and returns what it keeps.
STAGES = [
    ("toxicity", toxicity_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("mixing", mix_stage),
    ("sharding", shard_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written once and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, f"corpus-{name}")
    return docs
