"""The operators of this package over a folder of tables, with production settings.

Each function takes the session and the folder and returns one row per document.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import (
    bpe_automaton, collocations, exact_dedup, fingerprints, license_scan, merkle, mixing, near_dedup, quality, sharding,
    substring_dedup, token_counts, token_files, vocabulary,
)
from ledgerlink.session import checkpoint_root, state_folder

SHARDS = 16


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the one with the largest id stays."""
    return exact_dedup.mark_copies(_documents(spark, folder), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that sources meet their targets.

    Sources weigh 3, 1, 2 in turn and share one and a half times all words; none is
    taken more than twice.
    """
    mix = mixing.mix_sources(_documents(spark, folder), weights=(3, 1, 2), share=1.5, cap=2.0)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "rate"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in one of 16 shards of nearly equal size.

    The map from slots to shards is kept for each folder, so when its documents have
    grown, few of them change shard.
    """
    rows = sharding.slot_rows(_documents(spark, folder), SHARDS)
    placed = sharding.keep_map(spark, sharding.slot_sizes(rows), SHARDS, state_folder(spark, "balanced_shards", folder))
    return sharding.place(rows, placed).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def _tokenizer(name: str) -> str:
    return vocabulary.read_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place and coverage."""
    return license_scan.scan_licenses(_documents(spark, folder))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document in a lower-case word vocabulary, and whether they exceed 2048."""
    counts = token_counts.count_tokens(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    encoded = bpe_automaton.encode_texts(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), decoded_col="decoded")
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = fingerprints.fingerprint_edits(_documents(spark, folder), ranges)
    return prints.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones outside the held-out fold."""
    docs = _documents(spark, folder).select("doc_id", "text")  # other columns may share a name with the labels
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.train(docs.join(labels.where(~quality.in_fold(F.col("doc_id"))), "doc_id"))
    scored = docs.select("doc_id", quality.score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        quality.in_fold(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in groups linked by three-word shingles that agree to 85 percent."""
    return near_dedup.near_copies(_documents(spark, folder), words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand in earlier ones."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = substring_dedup.remove_repeats(_documents(spark, folder), parts)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def collocation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most strikingly."""
    return collocations.find_collocations(_documents(spark, folder), least=10, share=50, top=2000)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the files written for it."""
    path = f"{checkpoint_root(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    token_files.write_ids(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_files.with_checksum(token_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", "ids"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the Merkle tree of its folder, checked against a changed text.

    Half of the documents are checked as if their line feeds had been lost; ``verified``
    says whether the document still leads to the root.
    """
    docs = _documents(spark, folder)

    def leaf(text: Column) -> Column:
        return merkle.row_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)

    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(lost, leaf(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf(F.col("text")))
    manifest = merkle.build(docs, leaf(F.col("text")), "source", "doc_id", fanout=3, keep={"found": found})
    folded = merkle.fold(F.col("path"), F.col("found"))
    return manifest.rows.select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
