"""The corpus pipeline: from raw documents to token ids, in stages.

Each stage takes the session, the documents that the stage before has kept, and the folder of the
tables, and returns a DataFrame.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm import bpe, mixing, near_duplicates, secrets, toxicity
from scrubjay.llm.common import read_documents, spare_name, text_or_empty
from scrubjay.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold; those without text stay."""
    model = toxicity.document_model(docs, sf_dir)
    judged = toxicity.scored(docs, model)
    return judged.filter(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Of several rows with that doc_id, one stays.  Rows without a doc_id all stay."""
    copies = near_duplicates.near_duplicates(docs)
    kept = docs.join(copies.filter("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and n_chars brought up to date."""
    clean = secrets.redacted(F.col("text"), F.col("secrets"))
    found = secrets.scanned(docs).withColumn("text", clean)
    size = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def to_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that domains, languages and sources have their weights."""
    levels = {spare_name(docs.columns, name): value for name, value in mixing.document_tree().items()}
    return mixing.mixed(docs, levels, F.col("doc_id"), mixing.document_tokens_estimate()).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, token_ids (packed 32-bit integers) and n_tokens of every document."""
    ids = bpe.encode(text_or_empty(), bpe.rank_file_path())
    return docs.select("doc_id", "source", ids.alias("token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_copies),
    ("secrets", without_secrets),
    ("mixing", to_target_mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``, each written before the next one reads it."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
