"""The operators applied to the standard tables; each function takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    kd_shards,
    packing,
    quality_classifier,
    repeated_passages,
    simhash,
    storage,
    surrogates,
    token_alignment,
    token_files,
    url_filter,
    warc,
)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints that differ in three bits at most."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = simhash.near_duplicates(docs)
    return found.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies inside ten-word windows of benchmark items, and of which items."""
    found = decontamination.contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                                          spark.read.parquet(f"{tables}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", decontamination.words_hit().alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("runs") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The classifier's quality score of every document, and which documents were kept from its training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    trees = quality_classifier.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    found = quality_classifier.scores(docs, trees)
    return found.select("doc_id", quality_classifier.held_out().alias("held_out"), "score",
                        (F.col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's place, length and checksum in the corpus's token id files, read back from those files.

    `tokenizers` is the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = storage.new_folder(spark, "token-files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    files = token_files.write(docs, folder, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    found = token_files.read(spark, folder, files.checkpoint()).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    found = found.checkpoint()
    storage.remove(folder)
    return found


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with its checksum.

    `tokenizers` is the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    pieces = packing.pack_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                                    f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


URL_RULES = [
    url_filter.Rule(True, "com", "/"),
    url_filter.Rule(False, "example.com", "/en/"),
    url_filter.Rule(True, "www.example.com", "/en/"),
    url_filter.Rule(False, "net", "/es/"),
    url_filter.Rule(False, "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the url rules, and by how its host fares under them."""
    return url_filter.judge(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What the WARC archives hold of every page, after writing all pages and reading the files back."""
    folder = storage.new_folder(spark, "web-archives")
    warc.write(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    found = warc.read(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").checkpoint()
    storage.remove(folder)
    return found


def texts_without_personal_data(spark: SparkSession, tables: str, key: str = "change this key") -> DataFrame:
    """Every document's text with personal data and credentials replaced by surrogates drawn with `key`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key)


def texts_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the longer passages that earlier documents hold, and where those were."""
    return repeated_passages.without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes that keep similar documents together."""
    found = kd_shards.with_shards(spark.read.parquet(f"{tables}/documents.parquet"), 16)
    return found.select("doc_id", kd_shards.size_of().alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers fit together in every document.

    `tokenizers` is the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.alignment(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.json",
                                      f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *token_alignment.COLUMNS, digest.alias("groups_sha256"))
