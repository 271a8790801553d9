"""From raw documents to training shards: the stages of the corpus pipeline.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
with the same columns; the last adds the shard and slot of every row. ``run``
writes each stage's result and starts the next one from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.decontaminate import drop_contaminated
from loadcast.llm.jobs import SHARDS, table
from loadcast.llm.language import keep_identified
from loadcast.llm.mixing import mix_documents
from loadcast.llm.neardup import drop_near_duplicates
from loadcast.llm.sharding import shard_rows
from loadcast.llm.storage import stored_stage


def identify(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source up to its weighted target, repeating documents of small sources."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deal all rows into shards in a reproducible random order."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored_stage(name, stage(spark, docs, source_dir))
    return docs
