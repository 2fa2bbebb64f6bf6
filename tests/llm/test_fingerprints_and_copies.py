"""Fingerprints against a slow version written out run by run, and copies in odd tables."""

import random

import numpy as np

from ledgerlink.llm import exact_dedup, fingerprints
from ledgerlink.llm.texts import mix


def _mixed(value: int) -> int:
    return int(mix(np.array([value % 2**64], dtype=np.uint64))[0])


def _slow_fingerprint(text: str) -> list[int]:
    length = min(fingerprints.RUN, len(text))
    seen, slots = {}, {}
    for place in range(len(text) - length + 1 if text else 0):
        run = text[place : place + length]
        value = 0
        for character in run:
            value = (value * 0x9E3779B97F4A7C15 + ord(character)) % 2**64
        value, again = _mixed(value), seen.get(run, 0)
        seen[run] = again + 1
        if again:
            value = _mixed(value + again)
        slots.setdefault(value * fingerprints.SLOTS >> 64, []).append((value, place))
    parts = [fingerprints.EMPTY] * fingerprints.SLOTS
    for slot, found in slots.items():
        kept = [value for value, _ in sorted(sorted(found)[: fingerprints.KEPT], key=lambda x: x[1])]
        joined = 0
        for number in range(fingerprints.KEPT):
            joined = _mixed(joined + (kept[number] if number < len(kept) else 0) + number + 1)
        parts[slot] = joined % 65535 + 1
    return parts


def test_fingerprint_equals_slow_version():
    rng = random.Random(8)
    for size in [0, 1, 7, 8, 9, 60, 300, 2000]:
        for letters in ("ab", "abcdefgh é\U0001f600"):
            text = "".join(rng.choice(letters) for _ in range(size))
            assert fingerprints.fingerprint(fingerprints.characters(text)).tolist() == _slow_fingerprint(text)


def test_copies_in_a_table_with_maps(spark):
    docs = spark.createDataFrame(
        [(2, "a", {"x": 1}), (1, "a", {"y": 2, "x": None}), (3, None, None), (4, "", {})], "doc_id long, text string, `my tags` map<string,int>"
    )
    left = exact_dedup.drop_copies(docs)
    assert left.schema == docs.schema
    assert sorted(map(tuple, left.collect())) == [(1, "a", {"y": 2, "x": None}), (3, None, None)]
