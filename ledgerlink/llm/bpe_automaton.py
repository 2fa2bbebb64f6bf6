"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton starts as one state that every single byte leads back to. Each merge
``(u, v)``, in order of priority, adds a gadget to it: the state that ``u`` enters is
copied for ``u`` alone without its arc ``v``, and wherever ``u`` and then ``v`` could be
walked, a new arc ``uv`` leads straight to where ``v`` led. After the last merge, each
text has exactly one walk, and its labels are the encoding.

A state is thus known by the token that enters it. Storing every arc would take one entry
for each pair of tokens, so the gadgets are stored (what each token merges, and when) and
an arc is compiled into the transition table when it is first asked for.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.vocabulary import Vocabulary, special_splitter, word_splitter

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

AHEAD = 6
TABLE_LIMIT = 200_000
PIECES_LIMIT = 300_000
NEVER = 2**31

#: A space before white space or at the end.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)").search


class MergeAutomaton:
    """Encodes and decodes single words of a vocabulary without word-end marks."""

    def __init__(self, vocabulary: Vocabulary):
        self.labels = vocabulary.tokens
        self.born = dict.fromkeys(vocabulary.singles.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.gadgets: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.table: dict[tuple[int, bytes], tuple[int, int]] = {}
        for time, (left, right, merged) in enumerate(vocabulary.merges):
            # without a walk over left and right at this time, the gadget adds no arc
            walkable = left in self.born and right in self.born and self._arc(left, right, time)
            self.gadgets[left, right] = time
            if walkable and merged not in self.born:
                self.born[merged] = time
                self.parts[merged] = (left, right)
        self.tokens = {self.labels[i]: i for i in self.born}
        #: Length of the longest token by its first three bytes; others have two at most.
        self.reach: dict[bytes, int] = {}
        for label in self.tokens:
            if len(label) > 2:
                self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))

    def _arc(self, state: int, label: int, time: int = NEVER) -> bool:
        """Whether ``label`` leads on from the state that token ``state`` enters.

        Gadgets are undone from the latest to the first. The arc is missing if, while
        both tokens at the border were whole, a gadget for this pair had removed it. Of
        two equal merges the left one comes first.
        """
        left_until = right_until = time
        while True:
            removed = self.gadgets.get((state, label), NEVER)
            if removed < left_until and removed <= right_until:
                return False
            born_left, born_right = self.born[state], self.born[label]
            if born_left < 0 and born_right < 0:
                return True
            if born_left > born_right:
                left_until, state = born_left, self.parts[state][1]
            else:
                right_until, label = born_right, self.parts[label][0]

    def follows(self, state: int, label: int) -> bool:
        known = self.arcs.get((state, label))
        if known is None:
            if len(self.arcs) >= TABLE_LIMIT:
                self.arcs.clear()
            known = self.arcs[state, label] = self._arc(state, label)
        return known

    def encode(self, word: bytes) -> list[int]:
        """The labels of the only walk that spells ``word``.

        The transition table gives the arc for a state and the next bytes. Where it has
        none yet, or the arc proves a dead end, longer labels are tried first and the
        way found is entered. Every beginning of a word has one walk, so an end from
        which no arc leads on is never visited again, and the time is linear.
        """
        tokens, table, reach, size = self.tokens.get, self.table, self.reach.get, len(word)
        whole = tokens(word)
        if whole is not None:
            return [whole]
        path: list[int] = []
        dead: set[int] = set()
        searched = False
        state, at = -1, 0
        while at < size:
            step = table.get((state, word[at : at + AHEAD]))
            if step is not None and at + step[1] not in dead:
                state = step[0]
                path.append(state)
                at += step[1]
                continue
            searched = True
            for stop in range(min(size, at + reach(word[at : at + 3], 2)), at, -1):
                token = tokens(word[at:stop])
                if token is not None and stop not in dead and (state < 0 or self.follows(state, token)):
                    path.append(token)
                    state, at = token, stop
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary has no tokens for {word!r}")
                dead.add(at)
                at -= len(self.labels[path.pop()])
                state = path[-1] if path else -1
        if searched:
            self._enter(word, path)
        return path

    def _enter(self, word: bytes, path: list[int]) -> None:
        if len(self.table) >= TABLE_LIMIT:
            self.table.clear()
        state, at = -1, 0
        for token in path:
            length = len(self.labels[token])
            if length <= AHEAD:
                self.table[state, word[at : at + AHEAD]] = (token, length)
            state, at = token, at + length


class _Pieces(dict):
    """Packed ids of pieces by their text; forgotten when there are too many."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_LIMIT:
            self.clear()
        packed = self.encode(piece)
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class TextDecoder:
    """Turns packed ids into text by writing out the label of each arc."""

    def __init__(self, vocabulary: Vocabulary):
        self.labels = vocabulary.tokens | {i: name.encode("utf-8") for name, i in vocabulary.special.items()}

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts to packed little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer: str):
        vocabulary = Vocabulary.from_json(tokenizer)
        automaton = MergeAutomaton(vocabulary)
        self.decode = TextDecoder(vocabulary).decode
        self.split, self.cut = word_splitter(SPLIT), special_splitter(vocabulary.special)
        self.special = {name: pack("<I", i) for name, i in vocabulary.special.items()}
        self.words = _Pieces(lambda word: array("I", automaton.encode(word.encode("utf-8"))).tobytes())
        self.spaced = _Pieces(lambda piece: self._words(" " + piece))

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def _plain(self, text: str) -> bytes:
        """A text without special tokens.

        Where each space stands before a visible character, words never reach across
        it, and the pieces between spaces can be looked up whole.
        """
        if LOOSE_SPACE(text):
            return self._words(text)
        first, *pieces = text.split(" ")
        return self._words(first) + b"".join(map(self.spaced.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        parts = self.cut(text)
        return b"".join(self.special[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))


@lru_cache(2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(tokenizer)


@lru_cache(2)
def text_decoder(tokenizer: str) -> TextDecoder:
    """One decoder for all tasks of a worker process."""
    return TextDecoder(Vocabulary.from_json(tokenizer))


def encode_texts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded_col: str | None = None
) -> DataFrame:
    """``id_col, ids, n_tokens`` per document; ``tokenizer`` is the vocabulary file's content.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, one after the
    other, as training readers map them into memory. A null or empty text has no tokens.
    Special tokens written in a text are encoded as such. Rows are independent: repeated
    and null ids are kept as they are, and other columns are not read. ``decoded_col``
    names a further column for the text as decoded from the ids, in the same pass.
    """
    names = [id_col, "ids", "n_tokens", *([decoded_col] if decoded_col else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for rows in _slices(batch):
                ids = [encoder.encode(text.as_py() or "") for text in rows.column(1)]
                columns = [rows.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
                if decoded_col:
                    columns.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = f"`{id_col}` {id_type}, ids binary, n_tokens long" + (f", `{decoded_col}` string" if decoded_col else "")
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, fields)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col`` in place of the packed ids in ``ids_col``.

    Special tokens are written out. Bytes that are not UTF-8 become U+FFFD, and null ids
    a null text.
    """
    kept = [c for c in encoded.columns if c not in (ids_col, text_col)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = text_decoder(tokenizer).decode
        for batch in batches:
            for rows in _slices(batch):
                texts = [None if ids is None else text_of(ids) for ids in rows.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(texts, pa.string())], names=[*kept, text_col])

    fields = [f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept]
    return encoded.select(ids_col, *(f"`{c}`" for c in kept)).mapInArrow(decode, ", ".join([*fields, f"`{text_col}` string"]))


def _slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """A batch in small parts, so that results don't pile up beside their input."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
