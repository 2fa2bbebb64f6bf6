"""Repeated passages across documents, found by fixed blocks.

Every ``BLOCK`` words, a document has a reference block; every run of ``BLOCK`` words, at
any place, is looked up among the reference blocks of all documents. A passage of
``WINDOW`` words always holds a whole reference block, so whatever two documents share is
met. Around the hits, all windows are compared by their hashes, and those that an earlier
document has too join to the longest exact repeats.

Hashes travel packed: each task sends one row of bytes per bucket instead of one row per
word. A passage that a third of all documents share is one entry for each of them; pairs
of documents are never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.texts import text_bytes, window_hashes, word_hashes, word_spans

WINDOW = 13
BLOCK = (WINDOW + 1) // 2  # any window holds one whole block
ENTRIES = 1_000_000
NO_ID = 2**63 - 1
PACKED = "part int, hashes binary, ids binary, marks binary"
_NAMES = ["part", "hashes", "ids", "marks"]


def _planes(ids: np.ndarray) -> bytes:
    """The first bytes of all ids, then the second ones and so on, which compresses well."""
    return ids.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _bucket(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)


def _id_part(ids: np.ndarray, parts: int) -> np.ndarray:
    """Where :func:`remove_repeats` puts the documents with these ids."""
    return (ids % parts).astype(np.uint32)


def _packed(part: np.ndarray, hashes: np.ndarray, ids: np.ndarray, marks: np.ndarray, width: str) -> pa.RecordBatch:
    """One row per part; ``width`` is the numpy type that hashes are cut to."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else []
    columns: list[list] = [[], [], [], []]
    for start, own in zip(starts, np.split(order, starts[1:]) if len(part) else []):
        columns[0].append(int(part[start]))
        columns[1].append(hashes[own].astype(width).tobytes())
        columns[2].append(_planes(ids[own]))
        columns[3].append(np.packbits(marks[own]).tobytes())
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_NAMES)


def _unpacked(rows: pa.Table, width: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = [np.frombuffer(x.as_py(), width) for x in rows.column("hashes")]
    ids = [_ids(x.as_py()) for x in rows.column("ids")]
    marks = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(h)).astype(bool) for x, h in zip(rows.column("marks"), hashes)]
    if not hashes:
        return np.empty(0, width), np.empty(0, np.int64), np.empty(0, bool)
    return np.concatenate(hashes), np.concatenate(ids), np.concatenate(marks)


def _collected(found: Iterator[tuple[int, np.ndarray, np.ndarray]], parts: int, width: str) -> Iterator[pa.RecordBatch]:
    """Entries ``id, hashes, marks`` of documents, packed by bucket ``ENTRIES`` at a time."""
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        hashes = np.concatenate([h for _, h, _ in held])
        ids = np.repeat([i for i, _, _ in held], [len(h) for _, h, _ in held])
        return _packed(_bucket(hashes, parts), hashes, ids, np.concatenate([m for _, _, m in held]), width)

    for entry in found:
        if len(entry[1]):
            held.append(entry)
            size += len(entry[1])
        if size >= ENTRIES:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _words(text: str | None) -> np.ndarray:
    data = text_bytes(text)
    return word_hashes(data, word_spans(data)[0])


def _runs(docs: DataFrame, parts: int) -> DataFrame:
    """Every document's runs of ``BLOCK`` words; marked are those at its reference blocks."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                words = _words(text.as_py())
                if len(words) >= WINDOW:
                    hashes, place = np.unique(window_hashes(words, BLOCK), return_inverse=True)
                    reference = np.zeros(len(hashes), dtype=bool)
                    reference[place[::BLOCK]] = True
                    yield key.as_py(), hashes, reference

    return docs.select("key", "text").mapInArrow(lambda batches: _collected(found(batches), parts, "<u4"), PACKED)


def _answers(entries: DataFrame, parts: int, width: str, decide: Callable) -> DataFrame:
    """The entries that ``decide`` picks in each bucket, packed by where their documents are."""

    def run(rows: pa.Table) -> pa.Table:
        bucket = rows.column("part")[0].as_py()
        hashes, ids, marks = _unpacked(rows, width)
        order = np.argsort(hashes, kind="stable")
        hashes, ids, marks = hashes[order], ids[order], marks[order]
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        chosen = decide(starts, np.diff(np.append(starts, len(hashes))), ids, marks)
        full = hashes[chosen].astype(np.uint64)
        if width == "<u4":
            full |= np.uint64(bucket) << np.uint64(32)
        return pa.Table.from_batches([_packed(_id_part(ids[chosen], parts), full, ids[chosen], marks[chosen], "<u8")])

    return entries.groupBy("part").applyInArrow(run, PACKED)


def _shared_blocks(starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Runs in several documents, in one of them as a reference block."""
    return np.repeat((counts > 1) & np.logical_or.reduceat(marks, starts), counts)


def _seen_before(starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Windows that a document with a smaller id has too."""
    return ids > np.repeat(np.minimum.reduceat(ids, starts), counts)


def _by_document(rows: pa.Table) -> Callable[[int], np.ndarray]:
    hashes, ids, _ = _unpacked(rows, "<u8")
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order], ids[order]
    return lambda key: hashes[np.searchsorted(ids, key, "left") : np.searchsorted(ids, key, "right")]


def _covered(places: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in ``size`` places from a marked one on."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, places, 1)
    np.add.at(steps, np.minimum(places + size, length), -1)
    return steps[:-1].cumsum() > 0


def _windows(docs: DataFrame, hits: DataFrame, parts: int) -> DataFrame:
    """Windows of whole documents that hold a run which another document's block matches."""

    def found(texts: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        hits_of = _by_document(rows)
        for key, text in zip(texts.column("key"), texts.column("text")):
            own = hits_of(key.as_py())
            if not len(own):
                continue
            words = _words(text.as_py())
            runs = window_hashes(words, BLOCK)
            hit = np.isin(_bucket(runs, parts).astype(np.uint64) << np.uint64(32) | runs & np.uint64(2**32 - 1), own)
            before = np.concatenate(([0], hit.cumsum()))
            inside = before[WINDOW - BLOCK + 1 :] - before[: len(before) - (WINDOW - BLOCK + 1)]
            hashes = np.unique(window_hashes(words, WINDOW)[inside > 0])
            yield key.as_py(), hashes, np.zeros(len(hashes), dtype=bool)

    def run(texts: pa.Table, rows: pa.Table) -> pa.Table:
        batches = list(_collected(found(texts, rows), parts, "<u8"))
        return pa.Table.from_batches(batches, batches[0].schema if batches else _packed(*[np.empty(0, np.int64)] * 4, width="<u8").schema)

    return docs.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(run, PACKED)


def remove_repeats(docs: DataFrame, parts: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_words, n_removed, repeats, kept_text``.

    A word is removed if it lies in ``WINDOW`` consecutive words that also stand in a
    document with a smaller id. ``repeats`` lists the removed stretches as first word
    and end, ``kept_text`` joins the other words by one space. Windows are judged on the
    texts as given. Texts with fewer words, empty and null texts lose nothing. Rows that
    repeat an id don't count as earlier than each other; a null id counts as the largest.

    ``parts`` is the number of groups that documents and hashes are dealt into; each
    must fit into a task, so it grows with the table.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    docs = docs.select(
        F.pmod(key, F.lit(parts)).cast("int").alias("part"), key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    hits = _answers(_runs(docs, parts), parts, "<u4", _shared_blocks)
    repeated = _answers(_windows(docs, hits, parts), parts, "<u8", _seen_before)
    id_name = docs.schema["id"].dataType.simpleString()

    def run(texts: pa.Table, rows: pa.Table) -> pa.Table:
        repeats_of = _by_document(rows)
        sizes, removed, stretches, kept = [], [], [], []
        for key, text in zip(texts.column("key"), texts.column("text")):
            words = (text.as_py() or "").encode("utf-8").split()
            own = repeats_of(key.as_py())
            gone = np.zeros(len(words), dtype=bool)
            if len(own) and len(words) >= WINDOW:
                gone = _covered(np.flatnonzero(np.isin(window_hashes(_words(text.as_py()), WINDOW), own)), WINDOW, len(words))
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
            stretches.append(edges.reshape(-1, 2).tolist())
            kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode("utf-8"))
        return pa.table({
            id_col: texts.column("id"),
            "n_words": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "repeats": pa.array(stretches, pa.list_(pa.list_(pa.int64()))),
            "kept_text": pa.array(kept, pa.string()),
        })

    fields = f"`{id_col}` {id_name}, n_words long, n_removed long, repeats array<array<long>>, kept_text string"
    return docs.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(run, fields)
