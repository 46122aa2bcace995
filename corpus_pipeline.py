"""Prepare a corpus for training: good documents, one of each near-duplicate group, clean, private and packed.

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/sequences")

Each stage takes (spark, documents, tables folder). All but the last return documents with the columns they got.
Documents may have any further columns, and every stage accepts a table without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, packing, quality_classifier, simhash, storage, surrogates

#: The key of the surrogates for personal data; set SURROGATE_KEY to a secret of your own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "change this key")


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, fitted on the labelled ones.

    Null and empty texts are scored like any other, and repeated rows alike. Without labels everything is kept.
    """
    trees = quality_classifier.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality_classifier.good_documents(docs, trees)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id.

    Null and empty texts form one group. Repeated rows of the document that stays all stay, and so do rows without doc_id.
    """
    return simhash.one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark; null and empty texts hold none."""
    return decontamination.without_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by surrogates; n_chars follows the new text, and is 0 for a null one."""
    found = surrogates.with_surrogates(docs, SURROGATE_KEY)
    return found.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and pack them into training sequences.

    A null or empty text is packed as its end token alone, and a repeated row once for each time it occurs.
    """
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=1)


STAGES = [
    ("good quality", good_quality),
    ("without near duplicates", without_near_duplicates),
    ("without benchmark passages", without_benchmark_passages),
    ("without personal data", without_personal_data),
    ("packed sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a tables folder; each result is written before the next stage reads it.

    The tables between the stages lie below the folder that spark.checkpoint.dir names. They are removed at the end,
    once the last result is kept as a checkpoint.
    """
    folder = storage.new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    docs = docs.checkpoint()
    storage.remove(folder)
    return docs
