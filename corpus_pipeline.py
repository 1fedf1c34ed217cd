"""Prepare a text corpus for training, in stages that each read what the one before wrote.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark items go, secrets are masked, and the rest is cut into sampled pieces.  Each stage
takes (spark, docs, folder) and returns a DataFrame; all but the last keep the columns of the
documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm import contamination, near_duplicates, piece_sampling, secrets, toxicity
from grossnet.llm.text import numbered, stored, table, without

#: Percent of their five-word shingles that near copies share at least.
NEAR_COPY = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier scores below its threshold; the labels of ``folder`` train it."""
    classifier = toxicity.learned(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity("text", classifier) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near copies, also where rows repeat a doc_id or have none."""
    rows, row = numbered(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), NEAR_COPY)
    return without(rows, stored(found.where("not kept").select(F.col("doc_id").alias(row)), "copies"), row).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that hold no item of the benchmark table of ``folder``, whatever their doc_id."""
    rows, row = numbered(docs)
    found = contamination.contaminated(rows.select(F.col(row).alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return without(rows, stored(found.select(F.col("doc_id").alias(row)).distinct(), "contaminated"), row).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked and n_chars brought up to date."""
    masked = secrets.redact(docs, secrets.corpus_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def sample_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of all documents, for the model in TOKENIZER_DIR."""
    return piece_sampling.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("sampled pieces", sample_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table under ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
