"""Find license notices in texts by patience alignment.

A template is aligned with a stretch of text by the words that occur exactly once in
both: the longest run of them that stands in the same order in both is fixed, and each
gap between two fixed words is aligned in the same way, as further words are unique
there. The share of a template's words that end up aligned is its coverage. The words
that name the license must be among them. Lines with an SPDX identifier are read as they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.license_templates import TEMPLATES

#: Words for matching: letters and digits, so punctuation and layout don't matter.
#: "Version" before a number is no word of its own: "version 2", "v. 2", "v2" and "2" are the same.
TOKEN = regex.compile(r"(?i:version|v\.?)[\s#*/:-]*(?=\p{N})|([\p{L}\p{N}]+)")
COVERAGE = 0.8
_ID = r"(?P<id>(?!(?:NONE|NOASSERTION)\b)[A-Za-z0-9]++(?:[.:-]+[A-Za-z0-9]++)*+\+?)(?:[ \t)]+WITH[ \t]+[\w.-]+)?"
#: An SPDX line with every license of its expression; what follows WITH is an exception, no license.
SPDX = regex.compile(rf"(?i:SPDX-License-Identifier):[ \t(]*{_ID}(?:[ \t)]+(?:AND|OR)[ \t(]+{_ID})*")

Pairs = list[tuple[int, int]]


def _increasing(pairs: Pairs) -> Pairs:
    """The longest part of ``pairs`` (sorted by first place) whose second places increase."""
    ends: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(ends, place)
        back.append(last[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [place]
        last[pile : pile + 1] = [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def align(template: list[str], text: list[str]) -> Pairs:
    """Places of aligned words in template and text, both increasing."""
    found: Pairs = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = Counter(template[a:a_end]), Counter(text[b:b_end])
        places = {w: i for i, w in enumerate(text[b:b_end], b) if once[1][w] == 1}
        anchors = _increasing([(i, places[w]) for i, w in enumerate(template[a:a_end], a) if once[0][w] == 1 and w in places])
        found += anchors
        if anchors:
            bounds = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(bounds, bounds[1:])]
    return sorted(found)


def _close_up(pairs: Pairs, template: list[str], text: list[str]) -> Pairs:
    """``pairs`` with each word next to its neighbour where the text has it there too."""
    pairs = list(pairs)
    for n in range(len(pairs) - 2, -1, -1):
        (i, _), (k, after) = pairs[n], pairs[n + 1]
        if i + 1 == k and text[after - 1] == template[i]:
            pairs[n] = (i, after - 1)
    for n in range(1, len(pairs)):
        (k, before), (i, _) = pairs[n - 1], pairs[n]
        if k + 1 == i and text[before + 1] == template[i]:
            pairs[n] = (i, before + 1)
    return pairs


class Template(NamedTuple):
    license: str
    words: list[str]
    marks: list[range]  # places of the marked words, a range for each pair of braces


def _words(text: str) -> tuple[list[regex.Match], list[str]]:
    tokens = [m for m in TOKEN.finditer(text) if m[1]]
    return tokens, [m[1].lower() for m in tokens]


def read_templates(templates: dict[str, list[str]]) -> list[Template]:
    """The templates as words, with the places of those in braces."""
    read = []
    for name, texts in templates.items():
        for text in texts:
            words: list[str] = []
            marks = []
            for n, part in enumerate(regex.split("[{}]", text)):
                start = len(words)
                words += _words(part)[1]
                if n % 2:
                    marks.append(range(start, len(words)))
            read.append(Template(name, words, marks))
    return read


def needed_words(templates: list[Template], coverage: float) -> list[set[str]]:
    """For each template, words of which every notice aligns at least one.

    Marked words are always aligned, so the first of them that is no number is enough.
    Without marks, a notice can't lack more than ``1 - coverage`` of the template's words.
    So words that together stand for more than that are enough; words that other
    templates need too are taken first, then long ones.
    """
    needed = []
    known: set[str] = set()
    shared = Counter(w for t in templates for w in set(t.words))
    for template in templates:
        marked = [template.words[i] for mark in template.marks for i in mark]
        if marked:
            chosen = {next((w for w in marked if not w.isdigit()), marked[0])}
        else:
            chosen = set()
            counts = Counter(template.words)
            missing = len(template.words) * (1 - coverage) + 1e-9
            ranked = sorted(counts, key=lambda w: (w not in known, len(w) < 3, -len(w), -shared[w], w))
            while missing >= 0:
                word = ranked.pop(0)
                chosen.add(word)
                missing -= counts[word]
        known |= chosen
        needed.append(chosen)
    return needed


class Scanner:
    """Searches texts for templates; built once per task."""

    def __init__(self, templates: dict[str, list[str]], coverage: float):
        self.coverage = coverage
        self.templates = read_templates(templates)
        self.names = {name.lower(): name for name in templates}
        self.vocabulary = [set(t.words) for t in self.templates]
        self.seeds: dict[str, list[tuple[int, int]]] = {}
        for k, needed in enumerate(needed_words(self.templates, coverage)):
            for i, word in enumerate(self.templates[k].words):
                if word in needed:
                    self.seeds.setdefault(word, []).append((k, i))

    def _align(self, k: int, words: list[str], start: int) -> Pairs:
        """Template ``k`` aligned with the words around ``start``; empty if too few can be."""
        template = self.templates[k].words
        slack = 1 + len(template) // 5
        first = max(0, start - slack)
        window = words[first : start + len(template) + slack]
        least = self.coverage * len(template)
        if len(template) - len(self.vocabulary[k].difference(window)) < least:
            return []
        pairs = align(template, window)
        return [(i, first + j) for i, j in _close_up(pairs, template, window)] if len(pairs) >= least else []

    def _named(self, k: int, pairs: Pairs) -> bool:
        """Whether the marked words are aligned, those of a mark next to each other."""
        places = dict(pairs)
        return all(
            mark[0] in places and all(places.get(i) == places[mark[0]] + i - mark[0] for i in mark)
            for mark in self.templates[k].marks
        )

    def _declared(self, line: regex.Match) -> list[tuple[str, float, int, int]]:
        """The licenses of an SPDX line; the first notice begins with the line, others with their identifier."""
        found = []
        for start, end in line.spans("id"):
            name = regex.sub(r"(?i)(-only|-or-later|\+)$", "", line.string[start:end])
            found.append((self.names.get(name.lower(), name), 1.0, start if found else line.start(), end))
        return found

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``license, coverage, first character, end`` of the notices, which don't overlap.

        A template is tried wherever one of its needed words stands, and where it fits
        once more at the start that most of its words agree on. Of overlapping
        notices, the one with more aligned words stays, then the better covered, the
        earlier and the first by name. SPDX lines always stay.
        """
        tokens, words = _words(text)
        tried: dict[int, int] = {}
        hits = []
        for at, word in enumerate(words):
            for k, i in self.seeds.get(word, ()):
                if at < tried.get(k, 0):
                    continue  # inside a notice that is already found
                pairs = self._align(k, words, at - i)
                if pairs:  # a word before the notice may have placed it too early
                    starts = sorted(place - n for n, place in pairs)
                    pairs = max(self._align(k, words, starts[len(starts) // 2]), pairs, key=len)
                if pairs and self._named(k, pairs):
                    begin, end = pairs[0][1], pairs[-1][1] + 1
                    tried[k] = end
                    name, template, _ = self.templates[k]
                    hits.append((-len(pairs), -len(pairs) / len(template), begin, name, end))
        taken: list[tuple[str, float, int, int]] = []
        used: set[int] = set()
        for line in SPDX.finditer(text):
            taken += self._declared(line)
            first, last = (bisect_left(tokens, place, key=lambda t: t.start()) for place in line.span())
            used.update(range(first, last))
        for _, coverage, begin, name, end in sorted(hits):
            if used.isdisjoint(range(begin, end)):
                used.update(range(begin, end))
                taken.append((name, -coverage, tokens[begin].start(), tokens[end - 1].end()))
        return sorted(taken, key=lambda x: x[2])


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    coverage: float = COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per license notice: ``id_col, license, coverage, start, end, notice``.

    ``start`` and ``end`` are places in the text, in characters, and ``notice`` is what
    stands there. Braces in a template mark words that must be aligned. Whole texts are
    searched and every notice is returned. Texts without any word that a notice needs are
    filtered out by Spark before Python sees them. Null and empty texts have no notices;
    rows with null or repeated ids are scanned alike. Other columns of ``docs`` are
    neither read nor returned, whatever their names.
    """
    words = "|".join(sorted({"spdx"}.union(*needed_words(read_templates(templates), coverage))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, coverage)
        for batch in batches:
            rows, found = [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py()
                for name, covered, start, end in scanner.find(text):
                    rows.append(i)
                    found.append((name, covered, start, end, text[start:end]))
            columns = zip(*found) if found else [()] * 5
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=[id_col, "license", "coverage", "start", "end", "notice"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col), F.col(text_col))
        .where(F.col(text_col).rlike(rf"(?iU)(?<![\p{{L}}\p{{N}}])({words})(?![\p{{L}}\p{{N}}])"))
        .mapInArrow(scan, f"`{id_col}` {id_type}, license string, coverage double, start long, end long, notice string")
    )
