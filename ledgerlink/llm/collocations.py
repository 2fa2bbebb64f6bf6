"""Phrases whose words stand together far more often than their parts would suggest.

Only the longest windows are counted: each word with the two that follow it in its piece
of text, padded at the end. Every shorter phrase is the start of exactly those windows that
begin with it, so its count is a sum of window counts over a shorter prefix, and no second
pass over the texts is needed. Windows are shuffled once, by their first two words: pairs
add up where they are, and ROLLUP sums the pairs over first words and languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.tables import stored

WORDS_AT_ONCE = 3 * 2**19  # word numbers fit in 21 bits, three of them in one integer
TEXT_AT_ONCE = 2**23
ROWS_AT_ONCE = 2**16
PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_INSIDE = ~_BREAK
_INSIDE[list(b" \t")] = False


def window_counts(text: str) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """The distinct windows of a text: two words joined by a space, the third, the count.

    At the end of a piece of text the third word is null, and the second missing.
    """
    data = _LOWER[np.frombuffer(text.encode("utf-8"), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _INSIDE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
    letters = data[inside[1:-1]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    for first in range(0, len(starts), WORDS_AT_ONCE):
        last = min(first + WORDS_AT_ONCE + 2, len(starts))  # with the two words that follow
        count = min(WORDS_AT_ONCE, last - first)
        span = offsets[first : last + 1]
        words = pa.StringArray.from_buffers(
            last - first, pa.py_buffer((span - span[0]).astype(np.int32)), pa.py_buffer(letters[span[0] : span[-1]])
        ).dictionary_encode()
        number = np.zeros(last - first + 2, dtype=np.int64)
        number[:-2] = words.indices.to_numpy() + 1
        place = np.full(last - first + 2, -1, dtype=np.int32)
        place[:-2] = piece[first:last]
        second = np.where(place[1 : count + 1] == place[:count], number[1 : count + 1], 0)
        third = np.where(place[2 : count + 2] == place[:count], number[2 : count + 2], 0)
        windows, counts = np.unique((number[:count] << 42) | (second << 21) | third, return_counts=True)
        columns = []
        for shift in (42, 21, 0):
            word = (windows >> shift) & (2**21 - 1)
            columns.append(words.dictionary.take(pa.array(word - 1, mask=word == 0)))
        yield pc.binary_join_element_wise(*columns[:2], " ", null_handling="skip"), columns[2], pa.array(counts, pa.int64())


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        for windows in window_counts("\n".join(texts)):
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(windows[0]))
            table = pa.table([langs, *windows], names=["lang", "pair", "third", "n"])
            yield from table.to_batches(max_chunksize=ROWS_AT_ONCE)

    waiting: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if (value := text.as_py()):
                waiting.setdefault(lang, []).append(value)
                size[lang] = size.get(lang, 0) + len(value)
                if size[lang] >= TEXT_AT_ONCE or len(waiting) > 8 and sum(size.values()) >= 2 * TEXT_AT_ONCE:
                    yield from counted(lang, waiting.pop(lang))
                    del size[lang]
    for lang, texts in waiting.items():
        yield from counted(lang, texts)


def phrase_counts(docs: DataFrame, least: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, words, phrase, n``: phrases of one to three words that occur ``least`` times.

    The row with no words and a null phrase counts all words of the language.
    """
    langs = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    windows = docs.select(langs.alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        _count_windows, "lang string, pair string, third string, n long"
    )
    longest = windows.repartition("lang", "pair").groupBy("lang", "pair", "third").agg(F.sum("n").alias("n"))
    # every window counts for its pair (a null third word), frequent ones for themselves too
    none = F.lit(None).cast("string")
    is_frequent = F.col("third").isNotNull() & (F.col("n") >= least)
    counted = longest.select(
        "lang", "pair", F.explode(F.when(is_frequent, F.array("third", none)).otherwise(F.array(none))).alias("third"), "n"
    )
    pairs = counted.groupBy("lang", "pair", "third").agg(F.sum("n").alias("n"))
    one = F.substring_index("pair", " ", 1)
    is_frequent_pair = (F.col("n") >= least) & (F.col("pair") != one)
    # a pair counts for its first word, and a frequent phrase for itself
    prefixes = pairs.withColumn("phrase", F.explode(
        F.when(F.col("third").isNotNull(), F.array(F.concat_ws(" ", "pair", "third")))
        .when(is_frequent_pair, F.array("pair", one)).otherwise(F.array(one))
    ))
    is_word = ~F.contains("phrase", F.lit(" "))
    sums = prefixes.withColumn("words", F.when(is_word, F.col("n")).otherwise(0)).rollup("lang", "phrase").agg(
        F.sum("n").alias("n"), F.sum("words").alias("all"), F.grouping_id().alias("level")
    )
    level = F.col("level")
    return stored(
        sums.where((level == 0) & (F.col("n") >= least) | (level == 1)).select(
            "lang",
            F.when(level == 0, F.size(F.split("phrase", " "))).otherwise(0).alias("words"),
            "phrase",
            F.when(level == 0, F.col("n")).otherwise(F.col("all")).alias("n"),
        )
    )


def _with_count(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    known = counts.select(F.col("lang").alias("__lang"), F.col("phrase").alias("__phrase"), F.col("n").alias(name))
    return rows.join(known, (F.col("lang") == F.col("__lang")) & (F.col(part) == F.col("__phrase"))).drop("__lang", "__phrase")


def cohesion(together: Column, left: Column, right: Column) -> Column:
    """``1000000 * together**2 / (left * right)``, rounded down, in exact arithmetic."""
    whole = "decimal(19,0)"
    squared = together.cast(whole) * together.cast(whole) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", squared, left.cast(whole) * right.cast(whole))


def find_collocations(
    docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A phrase of two or three words that occurs ``a >= least`` times is cut into two parts
    that occur ``l`` and ``r`` times where the score (:func:`cohesion`) is lowest. It is
    left out if a longer phrase that contains it makes up ``share`` percent of its
    occurrences. ``n`` is the number of words of the language. A null language is ``und``,
    a null text empty; languages without words have no rows, nor has an empty table.
    """
    counts = phrase_counts(docs, least, lang_col, text_col)
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    total = counts.where("words = 0").select("lang", "n")

    word = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", word.alias("word"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("word", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("word", F.col("cut") + 1, F.size("word")), " ").alias("right"),
    )
    parts = counts.where("words in (1, 2)")
    scored = _with_count(_with_count(cuts, parts, "left", "l"), parts, "right", "r")
    lowest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("best")
    )

    longer = phrases.where("words = 3").select("a", "lang", F.explode(F.array(
        F.array_join(F.slice(word, 1, 2), " "), F.array_join(F.slice(word, 2, 2), " ")
    )).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    free = lowest.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("covered") * 100 < F.col("a") * share, F.lit(True))
    ).select("lang", "phrase", "a", "best.*")

    # the best of each part first, so that no task orders all phrases of a language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = free.withColumn("part", part).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    ).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
