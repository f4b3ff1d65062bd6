"""Text jobs over a folder of tables: each takes a session and the folder, and returns a
DataFrame with one row per document, page, vector or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temblor.llm import (decontamination, language_model, mixing, near_duplicates, page_text,
                         sentencepiece_fst, similar_vectors, token_counts, toxicity)
from temblor.llm.staging import staged
from temblor.session import table_path

TOXIC_FROM = 0.7


def _read(spark: SparkSession, sf_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table)).select(*columns)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document into pieces and decode them again."""
    model = sentencepiece_fst.read_model(tokenizer_file("piece_bpe_32k.model"))
    docs = _read(spark, sf_dir, "documents", "doc_id", "text")
    done = sentencepiece_fst.encode_texts(docs, model, decoded_col="decoded")
    return done.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       "decoded", F.col("decoded").eqNullSafe(F.col("text")).alias("is_exact"))


def token_count_check(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Count every document's tokens and flag those too long for a context of ``limit``."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id",
                          F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def cycling_weights(sizes: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sizes.withColumn("weight", (place - 1) % 3 + 1)


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Total size per source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents so that their sources take words in the ratio 1 : 2 : 3, repeating."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "source", "text")
    sizes = staged(docs.select("doc_id", "source",
                                      mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = mixing.source_targets(cycling_weights(source_sizes(sizes)))
    mixed = mixing.mix(sizes.withColumnRenamed("size", "words"), targets, F.col("words"),
                       [F.col("doc_id")])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model that learns from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _read(spark, sf_dir, "documents", "doc_id", "text").withColumn("held_out", held_out)
    model = toxicity.train(docs, _read(spark, sf_dir, "labels", "doc_id", "toxic").where(~held_out))
    scored = toxicity.add_score(docs, model, score_col="score")
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one to keep."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text")
    found = near_duplicates.near_duplicate_groups(docs, words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and which one to keep."""
    found = similar_vectors.similar_vector_groups(
        _read(spark, sf_dir, "embeddings", "vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, sf_dir, "pages", "page_id", "url", "html")
    return page_text.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's words are under the word pairs of all documents."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text")
    return language_model.score_documents(docs).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, and how many words of them."""
    found = decontamination.find_benchmark(_read(spark, sf_dir, "documents", "doc_id", "text"),
                                           _read(spark, sf_dir, "benchmark", "item_id", "text"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
