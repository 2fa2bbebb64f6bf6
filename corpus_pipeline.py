"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept. Between stages the table is
written to the shared checkpoint folder and read again, so a lost executor costs at most
the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import bpe_automaton, exact_dedup, mixing, near_dedup, quality, vocabulary
from ledgerlink.session import checkpoint_root

LEAST_QUALITY = 0.3


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.select("doc_id", "text").join(labels, "doc_id"), label_col="label")
    return docs.where(quality.score(F.col("text"), model) >= LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by five-word shingles that agree to 80 percent."""
    return near_dedup.drop_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out or repeated so that sources weigh 3, 1, 2 in turn."""
    return mixing.take_mix(docs, weights=(3, 1, 2), share=1.0, cap=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids, n_tokens, text``: token ids, and the text as decoded from them."""
    tokenizer = vocabulary.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe_automaton.encode_texts(docs, tokenizer, decoded_col="text")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{checkpoint_root(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        target = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
