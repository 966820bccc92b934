"""The filtering stages of the corpus pipeline on small rows made up here: NULLs, repeated ids, clashing column names and empty tables."""

import random

import pytest

import corpus_pipeline

RANDOM = random.Random(17)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(3, 8))) for _ in range(300)]
SCHEMA = "doc_id long, text string, score string, n_lines string, n_removed string, row string, id string, component_id string"


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


LEAKED, PASSAGE, COPIED = prose(40), "\n".join(prose(6) for _ in range(4)), prose(80)
#: Documents 1, 3, ... hold a made-up insult.
TOXIC = [(i, prose(30) + (" you utter zqxvwk " if i % 2 else " ") + prose(30)) for i in range(200)]


def run_stage(spark, folder, stage, docs):
    table = spark.createDataFrame([(*doc, *"abcdef") for doc in docs], SCHEMA)
    kept = dict(corpus_pipeline.STAGES)[stage](spark, table, folder)
    assert kept.columns == table.columns and dict(corpus_pipeline.STAGES)[stage](spark, table.limit(0), folder).count() == 0
    rows = kept.collect()
    assert all(tuple(row[2:]) == tuple("abcdef") for row in rows)
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)


def test_toxic_documents_go(spark, folder):
    kept = run_stage(spark, folder, "toxicity", [*TOXIC, (500, None), (501, ""), (None, prose(20)), TOXIC[0]])
    ids = [doc_id for doc_id, _ in kept]
    assert not {i for i in ids if i is not None and i < 200 and i % 2} and {500, 501, None} <= set(ids) and ids.count(0) == 2


def test_repeated_lines_go(spark, folder):
    own = prose(5)
    docs = [(1, PASSAGE), (2, own + "\n" + PASSAGE), (3, PASSAGE), (4, None), (5, ""), (None, PASSAGE)]
    assert run_stage(spark, folder, "line dedup", docs) == sorted([(1, PASSAGE), (2, own), (4, None), (5, ""), (None, PASSAGE)], key=repr)


def test_one_of_equal_documents_stays(spark, folder):
    other = prose(50)
    docs = [(1, COPIED), (2, COPIED), (3, COPIED + " end"), (4, other), (4, other), (5, None), (6, None), (7, "")]
    assert run_stage(spark, folder, "near duplicates", docs) == sorted([(1, COPIED), (4, other), (5, None), (6, None), (7, "")], key=repr)


def test_leaks_go(spark, folder):
    clean = prose(60)
    docs = [(1, clean), (2, prose(20) + " " + LEAKED + " " + prose(20)), (3, None), (4, ""), (1, clean)]
    assert run_stage(spark, folder, "benchmark decontamination", docs) == sorted([(1, clean), (1, clean), (3, None), (4, "")], key=repr)
