"""From raw documents to token ids: the library's corpus operators, one after another.

Each stage takes the session, the documents that the stage before it kept and the folder of tables, and
works on all of these documents. Its result is written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import bpe, exact, phrases, similar, toxicity
from ledgerlake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that a machine trained on the labelled ones takes for toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of similar ones: five-word shingles, a Jaccard similarity of 0.8."""
    return similar.one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return phrases.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add token ids, their number, and the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
