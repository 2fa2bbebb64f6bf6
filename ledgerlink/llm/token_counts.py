"""Token counts with a shortcut for words that are one token.

Most words of a text are whole entries of the vocabulary, but an entry is not always what
the merges make of its own text. So every entry is merged once beforehand; those that end
as a single token are known to count one, and only other words are merged in the texts.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.vocabulary import Vocabulary, special_splitter, word_splitter

#: How lower-case vocabularies with word ends split a normalised text; the rest is dropped.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

WORDS_LIMIT = 300_000
SHORT = 48
NONE = (2**31, -1)


def normalise(text: str) -> str:
    """Composed characters in lower case, each on its own (no special final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordCounts(dict):
    """The number of tokens of each word: proven ones first, others merged when met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.singles, self.last_singles = vocabulary.singles, vocabulary.last_singles
        self.ranks = {(left, right): (rank, merged) for rank, (left, right, merged) in enumerate(vocabulary.merges)}
        ends = {merged for _, _, merged in vocabulary.merges} | set(self.last_singles.values())
        self.whole = {}
        for i in ends:
            word = vocabulary.tokens[i]
            if self.merge(word) == [i]:
                try:
                    self.whole[word.decode("utf-8")] = 1
                except UnicodeDecodeError:  # part of a character, so never a word of a text
                    pass
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        count = len(self.merge(word.encode("utf-8")))
        if len(self) >= WORDS_LIMIT:
            self.clear()
            self.update(self.whole)
        if len(word) <= 64:
            self[word] = count
        return count

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word: the merge with the lowest rank first, leftmost on a tie."""
        if not word:
            return []
        tokens = [self.singles[b] for b in word[:-1]] + [self.last_singles[word[-1]]]
        if len(tokens) <= SHORT:
            return self._merge_short(tokens)
        following, previous = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        ranks, end = self.ranks, len(tokens)
        heap = [(ranks[pair][0], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = following[i]
            if tokens[i] != left or j == end or tokens[j] != right:
                continue  # one of the two has merged meanwhile
            tokens[i], tokens[j] = ranks[left, right][1], -1
            following[i] = after = following[j]
            if after < end:
                previous[after] = i
                if (found := ranks.get((tokens[i], tokens[after]))) is not None:
                    heapq.heappush(heap, (found[0], i, tokens[i], tokens[after]))
            if (before := previous[i]) >= 0 and (found := ranks.get((tokens[before], tokens[i]))) is not None:
                heapq.heappush(heap, (found[0], before, tokens[before], tokens[i]))
        return [t for t in tokens if t >= 0]

    def _merge_short(self, tokens: list[int]) -> list[int]:
        """The same by looking at every pair in each turn, which is faster for few tokens."""
        ranks = self.ranks
        found = [ranks.get(pair, NONE) for pair in zip(tokens, tokens[1:])]
        while found and (best := min(found)) is not NONE:
            i = found.index(best)
            tokens[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = ranks.get((tokens[i - 1], tokens[i]), NONE)
            if i < len(found):
                found[i] = ranks.get((tokens[i], tokens[i + 1]), NONE)
        return tokens


class PieceCounts(dict):
    """The number of tokens between two spaces; no word reaches across a space."""

    def __init__(self, tokenizer: str):
        super().__init__()
        vocabulary = Vocabulary.from_json(tokenizer)
        self.words = WordCounts(vocabulary)
        self.split, self.cut = word_splitter(SPLIT), special_splitter(vocabulary.special)

    def __missing__(self, piece: str) -> int:
        count = sum(map(self.words.__getitem__, self.split(normalise(piece))))
        if len(self) >= WORDS_LIMIT:
            self.clear()
        if len(piece) <= 64:
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        parts = self.cut(text)
        return len(parts) // 2 + sum(sum(map(self.__getitem__, part.split(" "))) for part in parts[::2])


@lru_cache(2)
def text_counter(tokenizer: str) -> PieceCounts:
    """One counter for all tasks of a worker process."""
    return PieceCounts(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` per document; ``tokenizer`` is the vocabulary file's content.

    Special tokens written in a text count one each. A null or empty text has no bytes
    and no tokens. Rows are independent: repeated and null ids are kept as they are, and
    other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_counter(tokenizer).count
        for batch in batches:
            counts = [tokens(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=[id_col, "n_bytes", "n_tokens"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(F.col(id_col), F.col(text_col), size).mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
