"""Cleaning of a document table for language-model training, from raw texts to token ids.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept and sf_dir holds the
labels and the benchmark, and returns a DataFrame. run() writes each result as Parquet and reads it again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.benchmark_leaks import benchmark_leaks
from scorewise.llm.lines import without_repeated_lines
from scorewise.llm.near_duplicates import near_duplicate_groups
from scorewise.llm.pieces import encode_pieces
from scorewise.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from scorewise.session import workspace_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, doesn't reject."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in earlier ones up to two characters.

    A document all of whose lines do goes too. One that was empty before stays.
    """
    had_text = docs.withColumn("__had_text", F.coalesce(F.trim("text") != "", F.lit(False)))
    left = without_repeated_lines(had_text).where(~F.col("__had_text") | (F.trim("text") != "")).drop("__had_text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text under the model piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir. Results of the stages stay in the job's working folder."""
    folder = workspace_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
