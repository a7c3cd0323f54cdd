"""The stages of the corpus pipeline one after another, on rows with odd columns, nulls and repeats."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copy_id long, labelled int, grade int, "
          "hash string, stay_id long, row int")


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(words))


@pytest.fixture()
def tables(spark, scratch):
    def write(docs, labels, benchmark):
        spark.createDataFrame([(i, t, "en", "a", 0, 1, 2, 3, "x", 4, 5) for i, t in docs], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return write


def test_each_stage_takes_effect(spark, tables):
    near = prose(1).split(" ")
    near[60] = "changed"
    # made-up insults for the test
    toxic = [(100 + i, prose(i, 30) + " vilefool vilefool filthy scum") for i in range(60)]
    clean = [(200 + i, prose(500 + i, 30)) for i in range(60)]
    question = prose(9, 20)
    docs = [(1, prose(1)), (2, prose(1).replace(" ", "\n")), (3, " ".join(near)), (4, prose(4) + " " + question), (5, None), (6, ""),
            (7, prose(7)), (7, prose(7)), *toxic, *clean]
    labels = [(i, 0, 1) for i, _ in toxic[:40]] + [(i, 1, 0) for i, _ in clean[:40]] + [(1, None, None)]
    folder = tables(docs, labels, [("q", question), (None, None)])
    result = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in result.collect()) == [1, 5, 7, *[i for i, _ in clean]]


def test_every_stage_but_the_last_keeps_the_columns(spark, tables):
    folder = tables([(1, prose(1)), (2, None), (None, prose(2))], [(1, 1, 0)], [("q", prose(3))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [], [])).count() == 0
