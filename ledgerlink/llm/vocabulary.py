"""What a tokenizer file states: tokens as bytes, merges in order, special tokens."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

import regex
from tokenizers import pre_tokenizers


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own byte; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """``tokens``: bytes of each id; ``merges``: (left id, right id, merged id) in order.

    ``singles`` maps each byte to its id, ``last_singles`` to the id that it has at the
    end of a word where the vocabulary marks word ends (else the same).
    """

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    singles: dict[int, int]
    last_singles: dict[int, int]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        stored = json.loads(text)
        ids, suffix = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        byte_of = byte_characters()
        tokens = {
            i: bytes(byte_of[c] for c in (name.removesuffix(suffix) if suffix else name))
            for name, i in ids.items() if name not in special
        }
        merges = []
        for merge in stored["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            merges.append((ids[left], ids[right], ids[left + right]))
        singles = {b: ids[c] for c, b in byte_of.items() if c in ids}
        last = {b: ids[c + suffix] for c, b in byte_of.items() if c + suffix in ids}
        return cls(tokens, merges, singles, last, special)


def read_file(path: str) -> str:
    """A tokenizer file from the submitting machine; tasks get its content, not its path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of a pattern, with letters and digits as tokenizers know them.

    The regex module follows newer Unicode tables than tokenizers do. Of the characters
    that Python's own, older tables leave unassigned, those that the library joins to
    punctuation are no letters or digits here.
    """
    plain = regex.compile(pattern).findall
    later = _later_letters()
    if not later:
        return plain
    ranges = "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in later) + "]"
    for name in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(name, f"[{name}--{ranges}]")
    strict = regex.compile(pattern, regex.V1).findall
    near_them = regex.compile(f"[{chr(later[0][0])}-{chr(sys.maxunicode)}]").search
    return lambda text: strict(text) if near_them(text) else plain(text)


@cache
def _later_letters() -> list[tuple[int, int]]:
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    recent = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f" !{c}" for c in recent))
    ranges: list[tuple[int, int]] = []
    for code in (ord(recent[start // 3]) for _, (start, end) in pieces if end - start == 3):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1] = (ranges[-1][0], code)
        else:
            ranges.append((code, code))
    return ranges


def special_splitter(special: dict[str, int]) -> Callable[[str], list[str]]:
    """A function that cuts a text at special tokens: ordinary parts at even places."""
    names = sorted(special, key=len, reverse=True)
    split = re.compile("(" + "|".join(map(re.escape, names)) + ")").split
    return lambda text: split(text) if any(name in text for name in names) else [text]
