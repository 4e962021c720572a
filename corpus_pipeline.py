"""From raw documents to training tokens.

Toxic documents go first, then exact copies, near duplicates and documents that contain
benchmark items; what remains is encoded. Each stage reads what the stage before it wrote,
so a failed run loses no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gardien.llm import byte_bpe, decontamination, exact_dedup, near_dedup, toxicity
from gardien.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the grammar learned from ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared scratch folder before the next."""
    target = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
