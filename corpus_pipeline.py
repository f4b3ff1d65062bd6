"""From raw documents to model input: drop toxic documents, keep one of each group of near
copies, mix the sources and encode the result.

Each stage takes a session, the documents that the stage before kept, and the folder of tables,
and returns a DataFrame. All but the last return the columns of ``documents``. Null and empty
texts pass every filter; only an encoding of nothing comes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.llm import jobs, mixing, near_duplicates, sentencepiece_fst, toxicity
from temblor.llm.staging import staged
from temblor.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learnt from the ``labels`` table finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    scored = toxicity.add_score(docs, model, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its runs
    of five words."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("id != component_id").select(F.col("id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources take words in the ratio 1 : 2 : 3,
    repeating; a document that enters several times gives as many rows."""
    words = mixing.word_count(F.col("text"))
    sizes = jobs.source_sizes(docs.select("source", words.alias("size")))
    targets = mixing.source_targets(jobs.cycling_weights(sizes))
    # Packed, so that no column of the documents meets one of the mix with the same name.
    packed = docs.select(F.struct(*docs.columns).alias("document"))
    mixed = mixing.mix(packed, targets, mixing.word_count(F.col("document.text")),
                       [F.col("document.doc_id")], F.col("document.source"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select("document.*", times.alias("_copy")).drop("_copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    model = sentencepiece_fst.read_model(jobs.tokenizer_file("piece_bpe_32k.model"))
    encoded = sentencepiece_fst.encode_texts(docs.select("doc_id", "source", "text"), model,
                                             remember=50_000)
    return encoded.select("doc_id", "source", "piece_ids",
                          F.coalesce(F.array_size("piece_ids"), F.lit(0)).alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the last."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
