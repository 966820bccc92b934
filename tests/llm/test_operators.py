"""Every operator against a plain version, on small rows made up here, with NULLs, empty and long texts, repeated rows and clashing names."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import decontamination, licenses, line_dedup, ngram_join, packing, quality, token_counts, toxicity, vector_search, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(3, 8))) for _ in range(400)]
CLASHING = ", id string, score string, task string, n_removed string"


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


def table(spark, texts: list, ids: list | None = None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, "a", "b", "c", "d") for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + CLASHING)


def edges(spark):
    return table(spark, [None, "", " \n\t ", "one", prose(50), prose(50), "é" * 40, prose(30_000), "<|endoftext|> x"], [1, 2, 3, 4, 5, 5, None, 7, 8])


def test_token_counts_equal_the_tokenizer(spark):
    own = Tokenizer.from_file(TOKENIZER)
    docs = edges(spark)
    expected = [len(own.encode(row.text or "", add_special_tokens=False).ids) for row in docs.collect()]
    for chunk in (1 << 16, 300):
        assert sorted(row.n_tokens for row in token_counts.token_counts(docs, TOKENIZER, chunk=chunk, overlap=16).collect()) == sorted(expected)
    assert token_counts.token_counts(table(spark, []), TOKENIZER).count() == 0


def test_packing_places_every_token_once(spark):
    own = Tokenizer.from_file(TOKENIZER)
    docs = table(spark, [None, "", *(prose(RANDOM.randint(1, 900)) for _ in range(80))])
    pieces = packing.pack_documents(docs, TOKENIZER, capacity=256).collect()
    for doc in docs.collect():
        ids = own.encode(doc.text or "", add_special_tokens=False).ids + [2]
        parts = sorted((row for row in pieces if row.doc_id == doc.doc_id), key=lambda row: row.piece)
        assert [row.start for row in parts] == [sum(row.length for row in parts[:i]) for i in range(len(parts))]
        assert sum(row.length for row in parts) == len(ids) and all(row.length == 256 for row in parts[1:])
        assert all(zlib.crc32(np.array(ids[row.start:row.start + row.length], "<u4").tobytes()) == row.ids_crc32 for row in parts)
    filled = {}
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.05 * sum(filled.values()) / 256 + 1
    assert packing.pack_documents(table(spark, []), TOKENIZER).count() == 0


def test_toxicity_finds_gapped_insults(spark):
    made_up = ["zorbfink", "quaxtrel", "vubbernok"]  # insults made up for this test
    def text(toxic: bool) -> str:
        words = prose(40).split()
        if toxic:
            word = RANDOM.choice(made_up)
            at = RANDOM.randrange(2, 6)
            words.insert(7, RANDOM.choice([word, word[:at] + "*" + word[at:], word[:at] + "x" + word[at:], " ".join(word)]))
        return " ".join(words)
    marks = [i % 3 == 0 for i in range(600)]
    docs = table(spark, [text(mark) for mark in marks] + [None, ""])
    labels = spark.createDataFrame([(i, int(mark)) for i, mark in enumerate(marks) if i < 450] + [(None, 1), (9999, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.toxicity_scores(docs, labels).collect()}
    right = [(scores[i] >= toxicity.TOXIC) == marks[i] for i in range(450, 600)]
    assert np.mean(right) > 0.9 and len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    assert scores[600] < toxicity.TOXIC and scores[600] == scores[601]
    assert toxicity.toxicity_scores(docs, labels.limit(0).fillna(0)).count() == 602


def test_quality_finds_junk_passages(spark):
    def junk() -> str:
        return prose(100) + " " + " ".join("".join(RANDOM.choices("#$%&0123", k=6)) for _ in range(60))
    marks = [i % 2 for i in range(200)]
    docs = table(spark, [prose(160) if mark else junk() for mark in marks] + [None, ""])
    labels = spark.createDataFrame([(i, mark) for i, mark in enumerate(marks) if i < 140], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality.quality_scores(docs, labels).collect()}
    assert np.mean([(scores[i] >= 0.5) == marks[i] for i in range(140, 200)]) > 0.9
    assert scores[200] == scores[201] and 0 <= scores[200] <= 1


@pytest.mark.parametrize("limit", [None, 1500])  # with the small one, groups are cut into blocks
def test_near_duplicates_equal_brute_force(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(ngram_join, "SEARCH_SHINGLES", limit)
        monkeypatch.setattr(ngram_join, "SKETCHED_SHINGLES", limit)
    base = [prose(60) for _ in range(12)]
    def edit(text: str) -> str:
        words = text.split()
        for _ in range(RANDOM.randint(0, 4)):
            words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS)
        return " ".join(words)
    texts = [None, "", "  ", "a b", "A B", *base, *(edit(RANDOM.choice(base)) for _ in range(80)), *base[:3], *(prose(20) + " " + base[0] for _ in range(5))]

    def shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if own == high else own for own in group]
    found = ngram_join.near_duplicate_groups(table(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]
    assert ngram_join.near_duplicate_groups(table(spark, [])).count() == 0


def test_sketches_lose_no_similar_pair():
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 1 << 63, draw.integers(1, 400), dtype=np.uint64)) for _ in range(60)]
    for own in sets[:60]:
        kept = draw.random(len(own)) > draw.choice([0.02, 0.1, 0.3])
        sets.append(np.union1d(own[kept], draw.integers(0, 1 << 63, draw.integers(0, 20), dtype=np.uint64)))
    sets = [own for own in sets if len(own)]
    groups = ngram_join.possible_groups(np.array([len(own) for own in sets]), [ngram_join.parity_sketch(own) for own in sets], 75)
    for i, own in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            shared = len(np.intersect1d(own, other))
            if 100 * shared >= 75 * (len(own) + len(other) - shared):
                assert groups[i] == groups[j] >= 0
    assert (groups < 0).sum() > 20


def test_archives_round_trip(spark, tmp_path):
    large = "<p>" + prose(60) + "</p>"
    rows = [(5, "http://a.b/ c", large), (3, None, large), (9, "http://a.b/d", large), (4, "u", "short"), (6, "u", "short"), (7, "u", None),
            (None, "u", "no id"), *((i, f"http://h/{i}", prose(200)) for i in range(20, 60))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "full"))
    found = {int(row.id): row for row in warc.read_archives(spark, str(tmp_path / "full")).collect()}
    assert len(found) == len(rows) - 1
    for page, _, html in rows:
        if page is not None:
            payload, row = (html or "").encode(), found[page]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert (row.record_type, row.refers_to) == (("revisit", "3") if page in (5, 9) else ("response", None))
            assert row.payload == (None if page in (5, 9) else payload)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_nearest_neighbours_have_recall(spark):
    points = np.random.default_rng(3).normal(size=(1500, 32))
    points[1] = points[0]
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in own] == list(range(1, 11)) and np.allclose([row.score for row in own], distance[[row.vec_id for row in own]])
        hits += len({row.vec_id for row in own} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 150 and (0, 1, 1, 0.0) in set(map(tuple, found)) and len(found) == 150
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nearest_neighbours_probe_more_of_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_SIZE", 1)
    points = np.random.default_rng(4).normal(size=(4000, 32))
    vectors = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()}
    exact = {(query, other) for query in range(0, 4000, 100) for other in np.argsort(((points - points[query]) ** 2).sum(axis=1))[1:11].tolist()}
    assert len(found) == 400 and len(found & exact) >= 0.9 * 400


def test_nearest_neighbours_of_few_vectors_are_all_found(spark):
    points = np.random.default_rng(5).normal(size=(8, 64))
    vectors = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in vector_search.nearest_neighbours(vectors, vectors).collect()}
    assert found == {(i, j) for i in range(8) for j in range(8) if i != j}


def test_benchmark_passages_are_found_exact_and_edited(spark):
    items = [prose(40) for _ in range(20)]
    def edited(item: str) -> str:
        words = item.split()
        del words[10]
        words[25] = "changed"
        return " ".join(words)
    texts = [prose(100) + " " + (item if i % 2 else edited(item)).upper() + "\n" + prose(80) for i, item in enumerate(items)] + [prose(300) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontamination.find_benchmark_passages(table(spark, [*texts, None, ""]), benchmark).collect()}
    assert all((i, i) in found for i in range(1, 20, 2)) and set(found) <= {(i, i) for i in range(20)} and len(found) >= 18
    assert (found[1, 1].distance, found[1, 1].first_word, found[1, 1].end_word) == (0, 100, 140)
    assert decontamination.find_benchmark_passages(table(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_passages_are_found_up_to_the_limit_of_edits(spark):
    items = [prose(39) for _ in range(120)]
    def edited(item: str, kind: int) -> str:
        words = item.split()
        places = [range(7), range(16, 23), range(32, 39), RANDOM.sample(range(39), 7)][kind]
        return " ".join(word if i not in places else "changed" for i, word in enumerate(words) if kind or i not in places)
    texts = [f"{prose(50 + i % 8)} {edited(item, i % 4)} {prose(50)}" for i, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_passages(table(spark, texts), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, i) for i in range(120)]


def test_licence_notices_by_dice(spark):
    texts = [f"{prose(30)}\nReleased under the MIT License.\n{prose(9)}", "All  RIGHTS reserved!", prose(50), None, "", "licence",
             prose(5) + "\n\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file\nexcept in compliance with "
             "the License. You may obtain a copy of the License at\n\n" + prose(9)]
    found = [(row.doc_id, row.licence) for row in licenses.licence_notices(table(spark, texts)).collect()]
    assert sorted(found) == [(0, "MIT"), (1, "proprietary"), (6, "Apache-2.0")]


def test_licence_notices_stand_anywhere_in_usual_wordings(spark):
    notices = {"Licensed under the MIT License.": "MIT", "Copyright 2021 Acme Inc. All rights reserved.": "proprietary", "distributed under the terms of the GNU GPL v2": "GPL-2.0",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "_Released under the ISC licence_": "ISC",
               "it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or": "LGPL-2.1",
               "SPDX-License-Identifier: AGPL-3.0": "AGPL-3.0", "available under the BSD 2-Clause License": "BSD-2-Clause", "licensed under CC BY-SA 3.0": "CC-BY-SA-3.0"}
    texts = [f"{prose(40)} {notice} {prose(40)}" for notice in notices] + ["Unlike the MIT License, others ask for more.", "filed under the terms of the treaty and its license"]
    found = [(row.doc_id, row.licence) for row in licenses.licence_notices(table(spark, texts)).collect()]
    assert sorted(found) == list(enumerate(notices.values()))


def test_repeated_windows_keep_first_occurrences(spark):
    passage = [prose(8) for _ in range(5)]
    texts = ["\n".join(["start", *passage, "end"]), "\n".join([*passage[:4], "", "own line"]), "\n".join(["x", *passage[1:3], "y"]), None, "", "a\nb",
             "\n".join(["first", *passage[:3], *passage[2:], "last"])]
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.drop_repeated_windows(table(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: ("own line", 4), 2: (texts[2], 0), 3: (None, 0), 4: ("", 0), 5: ("a\nb", 0), 6: ("first\nlast", 6)}
    assert line_dedup.drop_repeated_windows(table(spark, [])).count() == 0


@pytest.mark.parametrize("operator", [ngram_join.near_duplicate_groups, licenses.licence_notices, line_dedup.drop_repeated_windows])
def test_odd_rows_are_accepted(spark, operator):
    operator(edges(spark)).collect()
