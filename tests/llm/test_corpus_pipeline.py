"""Every stage of the corpus pipeline with repeated and missing ids, odd texts and an empty table.
All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(r.choice(("ba", "do", "ki", "lu")) + r.choice(("mo", "ne", "ri", "tu")) + str(r.randrange(30)) for _ in range(n))


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("i1", prose(99, 30)), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in df.collect())


def rows(spark, *pairs):
    return spark.createDataFrame([(i, t, "aa", "web", 1) for i, t in pairs], SCHEMA)


def test_language_drops_only_the_row_without_letters(spark, folder):
    a, b = prose(1), prose(2)
    docs = rows(spark, (1, a), (1, None), (2, "123 !!"), (None, b), (None, ""), (3, a), (3, a))
    assert kept(stage("language")(spark, docs, folder)) == sorted([(True, 1, a), (False, 0, b), (True, 3, a), (True, 3, a)])


def test_one_document_of_each_class_stays(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    docs = rows(spark, (1, a), (1, b), (2, a), (2, a), (4, c), (4, c), (None, b), (None, b), (5, a + " end"))
    assert kept(stage("near duplicates")(spark, docs, folder)) == sorted([(True, 1, a), (False, 0, b), (True, 4, c)])


def test_benchmark_passages_take_only_their_document(spark, folder):
    a, bad = prose(1), prose(4, 20) + " " + prose(99, 30)
    docs = rows(spark, (1, a), (1, bad), (None, bad), (None, a), (3, None))
    assert kept(stage("benchmark")(spark, docs, folder)) == sorted([(True, 1, a), (False, 0, a), (True, 3, "")])


def test_repeated_passages_leave_one_copy(spark, folder):
    lines = "\n".join(prose(i, 12) for i in range(5))
    own = prose(7)
    docs = rows(spark, (1, lines), (2, own + "\n" + lines), (3, lines), (4, None))
    assert kept(stage("repeated passages")(spark, docs, folder))[:1] == [(True, 1, lines)]
    assert all(lines not in text for _, i, text in kept(stage("repeated passages")(spark, docs, folder)) if i != 1)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, name):
    assert stage(name)(spark, rows(spark, (1, "x")).limit(0), folder).count() == 0
