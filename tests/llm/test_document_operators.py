"""The document operators on small made-up texts, against brute force and round trips."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlink.llm import (
    bpe_automaton, exact_dedup, fingerprints, license_scan, mixing, near_dedup, quality, queries, sharding,
    substring_dedup, token_counts, vocabulary,
)
from ledgerlink.session import state_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, hash int"  # two columns clash with inner names


def _story(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioustrn"), 5)) for _ in range(words))


def _rows() -> list[tuple]:
    """Made-up texts: a long one, copies, near copies, repeats, and odd rows."""
    base = _story(1, 120)
    texts = [base, base, base.upper(), base + " end", "start " + base, None, None, "", "   ", "one", "one two", "ONE two"]
    texts += [" ".join([_story(i, 9), base[:150], _story(i + 50, 9)]) for i in range(2, 8)]
    texts += ["same " * 60, "same " * 40, _story(90, 20_000), "日本語のテキスト <|endoftext|> x", "Released under the MIT License."]
    for i in range(12):  # copies with growing edits: some are linked only through others
        words = base.split(" ")
        words[5 * i : 5 * i + i] = [f"new{i}"] * i
        texts.append(" ".join(words))
    rows = [(i * 3, t, ["b", "a", None][i % 3], "x", i) for i, t in enumerate(texts)]
    return [*rows, (None, base, "a", "x", 0), (None, "no id here", None, None, None), rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def byte_file():
    return vocabulary.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def word_file():
    return vocabulary.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_exact_copies(docs, nothing):
    groups = defaultdict(list)
    for row in _rows():
        groups[row[1] or ""].append(row[0])
    got = exact_dedup.mark_copies(docs, keep="largest").collect()
    assert len(got) == len(_rows())
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r["text_sha256"]]
        best = max((i for i in ids if i is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(ids), r["doc_id"] == best)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.mark_copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


def test_colliding_hashes_do_not_merge_texts(docs):
    from pyspark.sql import functions as F

    colliding = exact_dedup.mark_copies(docs, key=lambda text: F.lit(b"same")).collect()
    assert sorted(map(repr, colliding)) == sorted(map(repr, exact_dedup.mark_copies(docs).collect()))


def _components(rows, words, percent):
    sets = defaultdict(list)
    for key, text, *_ in rows:
        found = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        if key is not None:
            sets[key].append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if any(100 * len(x & y) >= percent * len(x | y) and x and y for x in sets[a] for y in sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_copies_match_all_pairs(docs, nothing, words, percent):
    got = near_dedup.near_copies(docs, words, percent).collect()
    want = _components(_rows(), words, percent)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    assert len(got) == len(_rows()) and all(r["kept"] for r in got if r["doc_id"] is None)
    assert near_dedup.near_copies(nothing).count() == 0


def _letters() -> list[tuple]:
    """Made-up form letters: one template with own words in each, some with near copies."""
    template = _story(5, 100).split(" ")
    rows = []
    for i in range(60):
        words = list(template)
        for n in range(2 + i % 5):
            words[9 + 17 * n : 11 + 17 * n] = _story(1000 * n + (i if i % 4 else i // 12), 2).split(" ")
        rows.append((i * 7 % 60, " ".join(words), "a", "x", i))
    return rows


def test_texts_with_many_near_copies_are_compared_in_one_group(spark):
    """Made-up copies of one text, each with a few words of its own."""
    words = _story(3, 300).split(" ")
    rows = [(i, " ".join(f"own{i}" if n % 97 == 8 * i else word for n, word in enumerate(words)), "a", "x", i) for i in range(12)]
    sets = near_dedup._sketches(spark.createDataFrame(rows, SCHEMA), 3, "doc_id", "text").select("id", "size", "bands")
    found = near_dedup._candidates(sets, 0.85).select("hub", "id").collect()
    assert sorted(r["id"] for r in found) == list(range(12)) and len({r["hub"] for r in found}) == 1


def test_texts_are_compressed_on_the_way_to_their_group(spark):
    rows = [(i, _story(i, 500), "a", "x", i) for i in range(3)] + [(3, None, "a", "x", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id as id", "text")
    packed = {r["id"]: r for r in near_dedup._packed(docs).collect()}
    assert [packed[i]["length"] for i in range(4)] == [len((row[1] or "").encode()) for row in rows]
    assert all(len(packed[i]["packed"]) < 0.7 * packed[i]["length"] for i in range(3))


@pytest.mark.parametrize("percent, levels", [(75, 1), (85, 4)])
def test_letters_of_a_large_group_match_all_pairs(spark, monkeypatch, percent, levels):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    monkeypatch.setattr(near_dedup, "LEVELS", levels)
    got = near_dedup.near_copies(spark.createDataFrame(_letters(), SCHEMA), 3, percent).collect()
    want = _components(_letters(), 3, percent)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert 1 < len(set(want.values())) < 60


def test_groups_of_a_few_thousand_letters_are_compared_at_once(spark):
    """Regrouping by differences moves all members several times, which pays for larger groups only."""
    compared = spark.range(3500).selectExpr("0L as hub", "0L as base", "id", "id % 2 = 0 as linked", "array(id, -id) as differences")
    assert [row["blocks"] for row in near_dedup._open_groups(compared).collect()] == [1]


def test_repeated_passages_match_brute_force(docs, nothing):
    rows = [(2**63 if k is None else k, WORD.findall(t or "")) for k, t, *_ in _rows()]
    first = {}
    for key, words in sorted(rows):
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), key)
    want = []
    for key, words in rows:
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < key:
                gone.update(range(i, i + 13))
        want.append((key % 2**63 if key < 2**63 else -1, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.remove_repeats(docs, parts=5).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == sorted(want)
    assert substring_dedup.remove_repeats(nothing, parts=5).count() == 0


def test_encoding_matches_the_library_and_decodes_back(docs, nothing, byte_file):
    library = Tokenizer.from_str(byte_file)
    encoded = bpe_automaton.encode_texts(docs.select("doc_id", "text"), byte_file)
    want = sorted((library.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in _rows())
    got = bpe_automaton.decode_ids(encoded.withColumn("copy", encoded["ids"]), byte_file, ids_col="copy").collect()
    assert sorted((np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in got) == want
    at_once = bpe_automaton.encode_texts(docs, byte_file, decoded_col="text").collect()
    assert sorted((np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in at_once) == want
    assert bpe_automaton.encode_texts(nothing, byte_file).count() == 0


def test_token_counts_match_the_library(docs, word_file):
    library = Tokenizer.from_str(word_file)
    got = token_counts.count_tokens(docs, word_file).collect()
    want = [(len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in _rows()]
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in got) == sorted(want)


def test_odd_strings_split_as_in_the_library(byte_file, word_file):
    encoder, counter = bpe_automaton.TextEncoder(byte_file), token_counts.PieceCounts(word_file)
    libraries = Tokenizer.from_str(byte_file), Tokenizer.from_str(word_file)
    rng = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", "a", "the", "'s", "1", "é", "!", " ", "́", "Σ", "漢", "\U0001f600", "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choice(parts, rng.integers(0, 25)))
        by_bytes, by_words = (library.encode(text, add_special_tokens=False).ids for library in libraries)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == by_bytes
        assert counter.count(text) == len(by_words)


def test_fingerprints(docs, nothing):
    rows = sorted(((-1 if r[0] is None else r[0], r[1] or "") for r in _rows()))
    want = []
    for i, (key, text) in enumerate(rows):
        following, cut = rows[(i + 1) % len(rows)][1], len(text) // 4
        want.append((key, len(text), text[: len(text) - cut] + following[:cut]))
    got = fingerprints.fingerprint_edits(docs, ranges=4).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_chars"], r["edited"]) for r in got) == sorted(want)
    assert fingerprints.fingerprint_edits(nothing, ranges=4).count() == 0
    text = fingerprints.characters(_story(5, 400))
    own = fingerprints.fingerprint(text)
    moved = fingerprints.fingerprint(np.concatenate((text[1200:], text[:1200])))
    small_edit = fingerprints.fingerprint(np.concatenate((text[:600], text[610:])))
    assert fingerprints.likeness(own, own) == 1 >= fingerprints.likeness(own, small_edit) > 0.8 > fingerprints.likeness(own, moved)


def test_shards_are_even_and_rebalancing_moves_little(spark, docs, nothing, tmp_path):
    rows = sharding.slot_rows(docs, 4)
    sizes = sharding.slot_sizes(rows)
    placed = sharding.assign(sizes, 4)
    got = sharding.place(rows, placed).collect()
    for shard in range(4):
        places = sorted(r["position"] for r in got if r["shard"] == shard)
        assert places == list(range(len(places)))
    assert len(got) == len(_rows())
    even = {slot: 100 + slot % 7 for slot in range(sharding.SLOTS)}
    before = sharding.assign(even, 8)
    after = sharding.rebalance(before, even, 9)
    loads = np.bincount(after, [even[s] for s in range(sharding.SLOTS)])
    assert loads.max() < 1.01 * loads.min() and np.mean(np.array(before) != after) < 0.13
    path = str(tmp_path / "map")
    assert [sharding.save_map(spark, before, path), sharding.save_map(spark, after, path)] == [1, 2]
    assert sharding.load_map(spark, path) == (2, after) and sharding.load_map(spark, path, 1) == (1, before)
    assert sharding.place(sharding.slot_rows(nothing, 4), placed).count() == 0


@pytest.mark.parametrize("copies, together", [(95, True), (105, False)])
def test_equal_texts_are_split_only_if_they_exceed_a_shard(spark, copies, together):
    texts = ["x" * 99] * copies + [f"{i:099d}" for i in range(200 - copies)]
    rows = sharding.slot_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    slots = {r["slot"] for r in rows.where("id < " + str(copies)).collect()}
    assert (len(slots) == 1) == together


def test_documents_keep_their_shard_when_the_folder_grows(spark, tmp_path):
    folder = str(tmp_path)

    def grow(first, last):
        rows = [(i, f"{i} " * (20 + i % 50)) for i in range(first, last)]
        spark.createDataFrame(rows, "doc_id long, text string").write.mode("append").parquet(f"{folder}/documents.parquet")
        return {r["doc_id"]: r["shard"] for r in queries.balanced_shards(spark, folder).collect()}

    before = grow(0, 5000)
    assert grow(0, 0) == before
    after = grow(5000, 5500)
    assert len(after) == 5500 and sum(after[i] != shard for i, shard in before.items()) < 500
    assert sharding.load_map(spark, state_folder(spark, "balanced_shards", folder))[0] == 2


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, "w " * (5 + i * 7 % 90), f"s{min(i % 9, 4)}") for i in range(1800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(table, weights=(3, 1, 2), share=1.5, cap=2.0).collect()
    taken, target = defaultdict(int), {}
    for r in mix:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2 and r["target"] <= 2 * r["source_size"]
    assert abs(sum(target.values()) / (1.5 * sum(r["size"] for r in mix)) - 1) < 1e-9
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert mixing.mix_sources(docs, (3, 1, 2), 1.5).count() == len(_rows())
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == mixing.take_mix(nothing).count() == 0


def _slow_targets(sizes: dict, weights: tuple, share: float, cap: float) -> dict:
    """Deal out the words by weight; a full source stops and the rest goes to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in full)
        over = [s for s in sizes if s not in full and left * weight[s] / open_weight > cap * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / open_weight for s in sizes if s not in full}
        for s in over:
            full[s] = cap * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("words", [{"a": 400, "b": 0, "c": 90, None: 700}, {"a": 0, None: 0}, {"a": 50}])
def test_mix_with_sources_without_words(spark, words):
    rows = [(i, "w " * (n // 40 + i % 5 if n else 0), s) for s, n in words.items() for i in range(40)]
    table = spark.createDataFrame([*rows, (900, None, "a")], "doc_id long, text string, source string")
    mix = mixing.mix_sources(table, weights=(3, 1, 2), share=1.5, cap=2.0).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mix:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    want = _slow_targets(sizes, (3, 1, 2), 1.5, 2.0) if any(sizes.values()) else dict.fromkeys(sizes, 0)
    assert len(mix) == len(rows) + 1
    assert all(abs(r["target"] - want[r["source"]]) < 1e-6 for r in mix)
    assert all(abs(taken[s] - want[s]) <= 25 for s in want)
    copied = mixing.take_mix(table, weights=(3, 1, 2), share=1.5, cap=2.0)
    assert copied.count() == sum(r["copies"] for r in mix)


def test_quality_on_held_out_texts(spark, nothing):
    good = [_story(i, 60).capitalize() + "." for i in range(300)]
    bad = [" | ".join(_story(i, 40).split(" ")) if i % 2 else "again " * 50 for i in range(300, 600)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.where(~quality.in_fold(table["doc_id"])))
    held = table.where(quality.in_fold(table["doc_id"])).select("quality", quality.score(table["text"], model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in held]) > 0.97
    empty = quality.train(nothing.selectExpr("doc_id", "text", "cast(null as int) quality"))
    assert empty.score(np.array([quality.measure(None), quality.measure("")])).tolist() == [0.5, 0.5]


def test_quality_ignores_other_columns_of_documents(spark, tmp_path):
    rows = [(i, f"{'good words here' if i % 2 else 'zz 9 zz'} {i}", "clash") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, quality string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.text_quality(spark, str(tmp_path)).count() == 60


def test_license_notices(spark, docs, nothing):
    text = "Intro.\nlicensed under the   Apache License,\nversion 2.0 and more. Released under the fine MIT License. under the"
    table = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "the license of the version")], "doc_id long, text string")
    got = license_scan.scan_licenses(table).collect()
    assert [(r["doc_id"], r["license"]) for r in sorted(got, key=lambda r: r["start"])] == [(1, "Apache-2.0"), (1, "MIT")]
    assert all(text[r["start"] : r["end"]] == r["notice"] for r in got)
    assert [r["license"] for r in license_scan.scan_licenses(docs).collect()] == ["MIT"]
    assert license_scan.scan_licenses(nothing).count() == 0


def _licenses(text: str) -> list[str]:
    return [name for name, *_ in license_scan.Scanner(license_scan.TEMPLATES, license_scan.COVERAGE).find(text)]


@pytest.mark.parametrize("text, licenses", [
    ("Released under the BSD License.", []),
    ("released under the Apache License", []),
    ("It was released under the license.", []),
    ("Licensed under the Apache License, Version 1.1, 2 files.", []),
    ("Released under an _MIT_ License.", ["MIT"]),
    ("Licensed under the Apache License v2.0", ["Apache-2.0"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("Released under the 3-Clause BSD License", ["BSD-3-Clause"]),
    ("Released under the Apache 2.0 license", ["Apache-2.0"]),
    ("Licensed under Apache 2.0", ["Apache-2.0"]),
    ("Licensed under MIT", ["MIT"]),
    ("Das ist ein Text mit Worten under MIT", []),
    ("Licensed under the GPL v3.0", ["GPL-3.0"]),
    ("Licensed under the GPLv2", ["GPL-2.0"]),
    ("Licensed under the LGPL 2.1", ["LGPL-2.1"]),
    ("Released under the BSD license (3-clause)", ["BSD-3-Clause"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("made available under the terms of the license", []),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 "
     "which is available at https://www.eclipse.org/legal/epl-v20.html", ["EPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Available under the Creative Commons Attribution 4.0 License", ["CC-BY-4.0"]),
])
def test_notice_needs_the_name_of_its_license(text, licenses):
    assert _licenses(text) == licenses


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    spark.createDataFrame([(i * 3, i % 2) for i in range(30)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns and 0 < kept.count(), name
    assert corpus_pipeline.STAGES[0][1](spark, docs, str(tmp_path)).columns == docs.columns
    assert "ids" in corpus_pipeline.STAGES[4][1](spark, kept, str(tmp_path)).columns


@pytest.mark.parametrize("before", ["All of it is in the project.", "See the associated documentation.", "Read the documentation files."])
def test_notice_is_whole_after_words_it_shares(before):
    grant = license_scan.TEMPLATES["MIT"][-1]
    scanner = license_scan.Scanner(license_scan.TEMPLATES, license_scan.COVERAGE)
    text = f"{_story(5, 40)} {before} {grant} And more."
    [(name, coverage, start, end)] = scanner.find(text)
    assert (name, coverage, text[start:end]) == ("MIT", 1.0, grant.rstrip("."))


def test_version_is_kept_after_words_a_notice_shares():
    assert _licenses("Cite this work as X. This work is licensed under the GNU General Public License, version 3.") == ["GPL-3.0"]


def test_each_template_is_reported_as_its_own_license():
    for name, texts in license_scan.TEMPLATES.items():
        for text in texts:
            assert _licenses(re.sub("[{}]", "", text)) == [name], text


GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or\n * modify it under the terms of the {} General Public\n"
    " * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version."
)
BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.\n",
    "3. The name of the author may not be used to endorse or promote products derived from this software without specific "
    "prior written permission.\n",
    "THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.",
]


@pytest.mark.parametrize("text, licenses", [
    (GNU_HEADER.format("program", "GNU", "2"), ["GPL-2.0"]),
    (GNU_HEADER.format("program", "GNU", "3"), ["GPL-3.0"]),
    (GNU_HEADER.format("library", "GNU Lesser", "2.1"), ["LGPL-2.1"]),
    (GNU_HEADER.format("library", "GNU Lesser", "3"), ["LGPL-3.0"]),
    (GNU_HEADER.format("program", "GNU Affero", "3"), ["AGPL-3.0"]),
    (BSD_CLAUSES[0] + BSD_CLAUSES[2], ["BSD-2-Clause"]),
    ("".join(BSD_CLAUSES), ["BSD-3-Clause"]),
    ("Released under the BSD 2-Clause License", ["BSD-2-Clause"]),
    ("This is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("This is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\n", ["GPL-2.0"]),
    ("# SPDX-License-Identifier: (mit OR Apache-2.0) AND Zlib.", ["MIT", "Apache-2.0", "Zlib"]),
    ("SPDX-License-Identifier: Apache-2.0\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"] * 2),
    ("SPDX-License-Identifier: NONE", []),
])
def test_notices_that_are_easily_confused(text, licenses):
    assert _licenses(text) == licenses
