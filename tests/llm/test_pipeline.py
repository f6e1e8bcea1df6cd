"""Each stage of the corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline
from vitalspark.llm import batches

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, left string, row int, score double"


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(words))


SHARED = prose("shared")
ODD = [(1, None), (2, ""), (3, " \n")]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t), "x", 1, 0.5) for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels by a word that only toxic texts hold, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(100, 500)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, SHARED)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(stage, spark, folder, texts):
    docs = table(spark, texts)
    found = stage(spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in found.collect()}
    assert all((r.left, r.row, r.score, r.source) == ("x", 1, 0.5, None) for r in rows.values())
    return {i: r.text for i, r in rows.items()}, rows


def test_toxic_texts_go(spark, folder):
    labelled = [(i, prose(i, 30) + (" zzgrmpf" * 3 if i % 2 else " kind words")) for i in range(100, 500)]
    texts, _ = run(pipeline.drop_toxic, spark, folder, ODD + labelled)
    assert texts == dict(ODD + [x for x in labelled if not x[0] % 2])


def test_one_near_duplicate_stays(spark, folder):
    texts, _ = run(pipeline.drop_near_duplicates, spark, folder, [*ODD, (4, SHARED), (5, SHARED + " more"), (6, SHARED), (7, prose(7))])
    assert texts == dict([*ODD, (4, SHARED), (7, prose(7))])


def test_repeats_are_cut(spark, folder):
    own = "é� " + prose(6)
    texts, rows = run(pipeline.cut_repeats, spark, folder, [*ODD, (4, SHARED), (5, SHARED), (6, own + SHARED)])
    assert texts == dict([*ODD, (4, SHARED), (6, own)])
    assert rows[6].n_chars == len(own)


def test_leaks_go(spark, folder):
    texts, _ = run(pipeline.drop_benchmark_leaks, spark, folder, [*ODD, (4, prose(1) + " " + SHARED), (5, prose(5))])
    assert texts == dict([*ODD, (5, prose(5))])


@pytest.mark.parametrize("texts", [[], ODD[:2]])
def test_without_words(spark, folder, texts):
    batches._powers.clear()  # as in a process that has not seen a text yet
    for _, stage in pipeline.STAGES[:-1]:
        assert run(stage, spark, folder, texts)[0] == dict(texts)
    assert pipeline.tokenize(spark, table(spark, texts), folder).count() == len(texts)
