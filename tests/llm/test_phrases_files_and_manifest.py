"""Collocations, token files and the dataset manifest against slow versions of them.

All texts are made up for the tests.
"""

import glob
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlink.llm import collocations, merkle, queries, tables, token_files, vocabulary

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, position string, n int, tree array<int>"


def _rows(count: int = 120) -> list[tuple]:
    rng = np.random.default_rng(5)
    words = np.array(["New", "york", "city", "the", "THE", "of", "É", "été", "a-b", "x y", "42"])
    rows = []
    for i in range(count):
        picked = rng.choice(words, rng.integers(0, 60), p=[0.2, 0.2, 0.15, 0.15, 0.05, 0.05, 0.05, 0.05, 0.04, 0.03, 0.03])
        ends = rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "! "], len(picked))
        text = "".join(w + e for w, e in zip(picked, ends))
        rows.append((i * 7 % 1000, ["b", "a", None, "é", "B"][i % 5 if i % 7 else 0], [None, "en", "und", "fr"][i % 4], len(text), text))
    rows += [(5000, "b", "en", None, None), (5001, "lone", "xx", 0, ""), (5002, "b", "en", 3, " \n "), (5003, None, "de", 1, "x" * 3000)]
    rows += [(5004, "b", "en", 9, "new york city " * 2000), rows[3]]
    return [(*r, "clash", i, [i]) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def word_file():
    return vocabulary.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _collocations(rows, least, share, top):
    found, totals = defaultdict(Counter), Counter()
    for _, _, lang, _, text, *_ in rows:
        lang = lang or "und"
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(p) and p in (q[:-1], q[1:])]
            if any(100 * b >= share * a for b in longer):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("least,share,top", [(10, 50, 2000), (2, 80, 7), (1, 100, 2000)])
def test_collocations_match_brute_force(docs, least, share, top):
    got = collocations.find_collocations(docs, least, share, top).collect()
    assert sorted(map(tuple, got)) == sorted(_collocations(_rows(), least, share, top))


def test_collocations_of_nothing(nothing):
    assert collocations.find_collocations(nothing).count() == 0


def test_windows_are_whole_where_a_text_is_cut(monkeypatch):
    text = "a b c a b. c a b c\n" * 9
    def total():
        sums = Counter()
        for columns in collocations.window_counts(text):
            for *window, n in zip(*(c.to_pylist() for c in columns)):
                sums[tuple(window)] += n
        return sums
    whole = total()
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 4)
    assert total() == whole and sum(whole.values()) == 81


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_007, 3_000_000_000_011, 9_000_000_000_001
    row = spark.range(1).select(collocations.cohesion(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row["s"] == 10**6 * a * a // (left * right)


def test_token_files_match_the_library(spark, docs, word_file, tmp_path):
    odd = [(9000 + i, None, None, None, t, None, None, None) for i, t in enumerate([
        "a<|endoftext|>b <|startoftext|>", "İstanbul ΣΑΣ é ﬁ", "tab\tand wide\x1cspace", "it's 'S don't x_y 123 …", "日本語 text",
    ])]
    every = docs.unionByName(spark.createDataFrame(odd, SCHEMA))
    path = str(tmp_path / "ids")
    token_files.write_ids(every, word_file, path, end_id=2)
    got = token_files.read_ids(spark, path).orderBy("start").collect()
    library = Tokenizer.from_str(word_file)
    want = Counter()
    for key, _, _, _, text, *_ in _rows() + odd:
        want[key, *library.encode(text or "", add_special_tokens=False).ids, 2] += 1
    assert Counter((r["doc_id"], *r["ids"]) for r in got) == want
    assert [r["doc_id"] for r in got] == sorted(r["doc_id"] for r in got)
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]))
        start += len(r["ids"])
    sums = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in token_files.with_checksum(token_files.read_ids(spark, path)).collect()}
    assert sums == {(r["doc_id"], r["start"]): zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in got}


def test_every_latin_character_is_encoded_as_in_the_library(word_file):
    library, pieces = Tokenizer.from_str(word_file), token_files.PieceIds(word_file)
    letters = [chr(c) for c in range(0x21, 0x300)]
    for text in [*letters, *(f"Ab{c}'s{c}{c}1" for c in letters), "".join(letters)]:
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert pieces.encode(text) == want, text


def test_token_files_can_be_read_in_part(spark, word_file, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_GROUP_BYTES", 100_000)
    monkeypatch.setattr(token_files, "PAGE_BYTES", 4_000)
    path = str(tmp_path / "ids")
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.md5(F.col("id").cast("string")), "id").alias("text"))
    token_files.write_ids(rows.coalesce(1), word_file, path)
    groups = 0
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups += meta.num_row_groups
        for i in range(meta.num_row_groups):
            ids = next(c for c in map(meta.row_group(i).column, range(meta.num_columns)) if c.path_in_schema.startswith("ids"))
            assert ids.has_offset_index and ids.has_column_index
            assert {"RLE_DICTIONARY", "DELTA_BINARY_PACKED"} & set(ids.encodings)
    assert groups > 4
    index = token_files.read_ids(spark, path).drop("ids")
    assert "ids:" not in index._jdf.queryExecution().executedPlan().toString()
    few = token_files.read_ids(spark, path).where("doc_id between 500 and 510")
    assert few.count() == 11 and "GreaterThanOrEqual(doc_id,500)" in few._jdf.queryExecution().executedPlan().toString()


def test_token_files_of_nothing(spark, nothing, word_file, tmp_path):
    token_files.write_ids(nothing, word_file, str(tmp_path / "none"))
    assert token_files.with_checksum(token_files.read_ids(spark, str(tmp_path / "none"))).count() == 0


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings to its left and right on every level."""
    paths, members, level = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(level) > 1:
        parents, groups = [], []
        for i in range(0, len(level), fanout):
            run = level[i : i + fanout]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(_hash(*run))
            groups.append([leaf for j in range(len(run)) for leaf in members[i + j]])
        level, members = parents, groups
    return level[0], paths


def _manifest(rows, fanout):
    groups = defaultdict(list)
    for key, source, lang, n_chars, text, *_ in rows:
        groups[source].append((key, _leaf(key, source, lang, n_chars, text), text, (source, lang, n_chars)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf, *_ in sorted(groups[s], key=lambda r: r[:2])], fanout) for s in order}
    root, tops = _tree([trees[s][0] for s in order], fanout)
    result = []
    for s, top in zip(order, tops):
        for (key, leaf, text, (source, lang, n_chars)), path in zip(sorted(groups[s], key=lambda r: r[:2]), trees[s][1]):
            changed = text.replace("\n", "") if text is not None and zlib.crc32(str(key).encode()) % 2 == 0 else text
            digest = _leaf(key, source, lang, n_chars, changed)
            for left, right in path + top:
                digest = _hash(left, digest, right)
            proof = _hash(*(left + right for left, right in path + top))
            result.append((key, leaf, trees[s][0], root, proof, digest, digest == root))
    return result


@pytest.mark.parametrize("keep", [lambda r: True, lambda r: r[1] == "lone", lambda r: r[1] in ("a", "lone")])
def test_manifest_matches_a_plain_tree(spark, tmp_path, keep):
    rows = [r for r in _rows() if keep(r)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == Counter(_manifest(rows, 3))


def test_manifest_with_other_fanout_and_without_rows(spark, docs, nothing):
    leaf = merkle.row_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    manifest = merkle.build(docs, leaf, "source", "doc_id", fanout=2)
    assert manifest.root == _manifest(_rows(), 2)[0][3]
    assert manifest.rows.where(merkle.fold(F.col("path"), F.col("leaf")) != manifest.root).count() == 0
    empty = merkle.build(nothing, leaf, "source", "doc_id")
    assert empty.root is None and empty.rows.count() == 0


def test_positions_have_no_gaps(docs):
    placed = tables.in_order(docs, ["lang"], ["doc_id"], "place").collect()
    by_lang = defaultdict(list)
    for r in sorted(placed, key=lambda r: r["place"]):
        by_lang[r["lang"]].append((r["place"], r["doc_id"]))
    for found in by_lang.values():
        assert [p for p, _ in found] == list(range(len(found))) and [i for _, i in found] == sorted(i for _, i in found)
