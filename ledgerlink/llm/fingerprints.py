"""Order MinHash fingerprints: how alike two texts are, by content and by order.

A text's runs of ``RUN`` characters are numbered by occurrence, so that repeats count.
Their hashes fall into ``SLOTS`` parts; of each part the ``KEPT`` smallest are put back in
the order in which they stand in the text and hashed together. An edit changes only the
parts whose runs it touches, while moving passages about changes those that hold runs
from both sides of the move. Texts with an equal share of equal parts are equally alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.texts import mix

RUN = 8
SLOTS = 64  # a power of two
KEPT = 2
EMPTY = 0


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def fingerprint(text: np.ndarray) -> np.ndarray:
    """One 16-bit number per part; ``EMPTY`` where a text has no runs in it.

    A text shorter than a run is a single run; an empty text is empty in every part.
    """
    parts = np.zeros(SLOTS, dtype=np.uint16)
    if not len(text):
        return parts
    run = min(RUN, len(text))
    count = len(text) - run + 1
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(run):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += text[i : i + count]
    hashes = mix(hashes)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    if len(first) < count:  # number the occurrences of repeated runs, in text order
        occurrence = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
        repeated = occurrence > 0
        ranked[repeated] = mix(ranked[repeated] + occurrence[repeated].astype(np.uint64))
        again = np.argsort(ranked, kind="stable")
        ranked, order = ranked[again], order[again]
    starts = np.searchsorted(ranked, np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOTS.bit_length() + 1))
    ends = np.append(starts[1:], count)
    filled = np.flatnonzero(ends > starts)
    picks = starts[filled, None] + np.arange(KEPT)
    present = picks < ends[filled, None]
    picks = np.minimum(picks, count - 1)
    positions = np.where(present, order[picks], count)  # missing ones last
    in_text = np.argsort(positions, axis=1, kind="stable")
    chosen = np.take_along_axis(np.where(present, ranked[picks], np.uint64(0)), in_text, axis=1)
    joined = np.zeros(len(filled), dtype=np.uint64)
    for i in range(KEPT):
        joined = mix(joined + chosen[:, i] + np.uint64(i + 1))
    parts[filled] = (joined % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
    return parts


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal parts among those that either text fills; 1 for two empty texts."""
    filled = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def with_next(docs: DataFrame, ranges: int, id_col: str, text_col: str) -> DataFrame:
    """``part, extra, id, text`` such that each row's next document follows it in its part.

    Ids are cut into ranges. A range's last document is followed by a copy, marked
    ``extra``, of the first document of the next range that has any; the last range by
    the table's first document. Only the range bounds and each range's first id come to
    the driver. Null ids come first. Rows that share an id are ordered by their text.
    """
    least = -(2**63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("key"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bounds = sorted(set(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    edges = F.array(*(F.lit(int(b)) for b in bounds)).cast("array<long>")
    part = F.size(F.filter(edges, lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    rows = rows.withColumn("part", part.cast("int"))
    firsts = sorted((r["part"], r["first"]) for r in rows.groupBy("part").agg(F.min("key").alias("first")).collect())
    if not firsts:
        return rows.select("part", F.lit(False).alias("extra"), "id", "text")
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # the first one closes the last range
    previous = F.coalesce(*(F.when(F.col("key") == F.lit(k), F.lit(v)) for k, v in before.items()))
    extra = rows.where(F.col("key").isin(list(before))).withColumn("part", previous)
    both = rows.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    return both.repartitionById(ranges, "part").sortWithinPartitions("part", "extra", "key", "text").select("part", "extra", "id", "text")


def fingerprint_edits(docs: DataFrame, ranges: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, and of the text with its end replaced by its neighbour's start.

    Returns ``id_col, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``. The edited text has its last quarter of characters replaced by the first
    as many of the next document by id (after the last, the first; see :func:`with_next`
    for null and repeated ids). Fingerprints are hexadecimal, four digits a part. A null
    text counts as empty. A single document is its own neighbour.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its next one: part, id, text, fingerprint
        done: list[tuple] = []
        for batch in batches:
            for part, extra, key, value in zip(*(c for c in batch.columns)):
                part, text = part.as_py(), characters(value.as_py())
                own = fingerprint(text)
                if held is not None and held[0] == part:
                    done.append(_compared(*held[1:], text, own))
                held = None if extra.as_py() else (part, key.as_py(), text, own)
                if len(done) >= 256:
                    yield _batch(done, id_type, id_col)
                    done = []
        if done:
            yield _batch(done, id_type, id_col)

    id_name = docs.schema[id_col].dataType.simpleString()
    id_type = pa.int32() if id_name == "int" else pa.int64()
    fields = "n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, ranges, id_col, text_col).mapInArrow(run, f"`{id_col}` {id_name}, {fields}")


def _compared(key, text: np.ndarray, own: np.ndarray, following: np.ndarray, its: np.ndarray) -> tuple:
    replaced = len(text) // 4
    edited = np.concatenate((text[: len(text) - replaced], following[:replaced]))
    changed = fingerprint(edited)
    hexes = (x.astype(">u2").tobytes().hex() for x in (own, changed))
    return (key, len(text), edited.tobytes().decode("utf-32-le"), *hexes, likeness(own, changed), likeness(own, its))


def _batch(rows: list[tuple], id_type: pa.DataType, id_col: str) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [id_col, "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
