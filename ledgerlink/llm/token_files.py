"""Token ids as Parquet files that can be read in part.

Documents are laid out in the order of their ids. Each row holds a document's ids as a
list column, with its length and its place in the file in columns of their own, so that
an index is read without touching a single id. Ids are dictionary or delta encoded. Small
row groups and pages with an index let a reader of few documents skip the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlink.llm.tables import stored
from ledgerlink.llm.vocabulary import byte_characters

KNOWN_PIECES = 600_000
ROW_GROUP_BYTES = 16 * 2**20
PAGE_BYTES = 256 * 2**10

# Printable ASCII and Latin letters, each of which is composed and has one lower-case form.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]*").fullmatch
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+").findall


class PieceIds(dict):
    """Token ids of each run of text between spaces, as little-endian 32-bit integers.

    For lower-case vocabularies that drop white space and split words as ``_LATIN_WORDS``
    does: no token reaches across a space. Words of Latin pieces go straight to the model;
    the whole tokenizer takes all others.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.letters = str.maketrans({b: c for c, b in byte_characters().items()})

    def __missing__(self, piece: str) -> bytes:
        if _LATIN(piece) and not any(s in piece for s in self.special):
            words = _LATIN_WORDS(piece.lower())
            if not piece.isascii():
                words = [word.encode("utf-8").decode("latin-1").translate(self.letters) for word in words]
            ids = [token.id for word in words for token in self.merge(word)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = pack(f"<{len(ids)}I", *ids)
        if len(self) >= KNOWN_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(2)
def piece_ids(tokenizer: str) -> PieceIds:
    """One encoder for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(tokenizer)


def write_ids(
    docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write ``docs`` to the new folder ``path``: ``id_col, n_tokens, start_in_file, ids``.

    ``tokenizer`` is the content of a vocabulary file as :class:`PieceIds` takes it;
    ``end_id`` is appended to each document. Files and rows are in ascending order of the
    id, null first; repeated ids are ordered by their text. A null text counts as empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(tokenizer).encode
        end = b"" if end_id is None else pack("<I", end_id)
        start = 0
        for batch in batches:
            ids = [encoder(text.as_py() or "") + end for text in batch.column(1)]
            sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            ends = np.cumsum(sizes)
            values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(ids))])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(start + ends - sizes), lists],
                names=[id_col, "n_tokens", "start_in_file", "ids"],
            )
            start += int(sizes.sum())

    key_type = docs.schema[id_col].dataType.simpleString()
    keys = [F.col(id_col), F.xxhash64(text_col)]
    ordered = docs.select(id_col, text_col).repartitionByRange(*keys).sortWithinPartitions(*keys)
    (
        ordered.mapInArrow(encode, f"`{id_col}` {key_type}, n_tokens long, start_in_file long, ids array<int>")
        .write.option("parquet.writer.version", "v2")  # ids outside a dictionary are delta encoded
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The files' columns, with ``start`` (ids of all documents before) for ``start_in_file``.

    Only selected columns are read: without ``ids`` this is an index of the files. Filters
    on the id skip row groups and pages.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    rows = spark.read.parquet(path).withColumn("file", file)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    before = stored(
        rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
        .select(F.col("file").alias("in_file"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    )
    placed = rows.join(before, F.col("file") == F.col("in_file"))
    return placed.withColumn("start", F.col("before") + F.col("start_in_file")).drop("file", "in_file", "before", "start_in_file")


def with_checksum(rows: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """``rows`` with the CRC-32 of each list ``ids`` (as little-endian 32-bit integers) in its place."""
    others = [c for c in rows.columns if c != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(others))
            values, offsets = np.asarray(ids.values, dtype="<i4"), np.asarray(ids.offsets)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*others, name])

    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.select(*others, "ids").mapInArrow(check, f"{types}, `{name}` long")
