"""Stages of the corpus pipeline on a small folder of tables with odd rows.

All texts here are made up for the test."""

import random

import pytest

import corpus_pipeline
from scholarmesh.llm import jobs
from scholarmesh.session import materialize

# Columns that bear the names of intermediate and result columns.
CLASHING = ["kept", "document", "copies", "size", "record", "score", "quality", "component_id", "item_id", "node", "key"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def prose(rng, n):
    return " ".join("".join(rng.choice("abdeiou") for _ in range(rng.randint(2, 6))) for _ in range(n))


def row(doc_id, text, source="a"):
    return (doc_id, text, None, source, None, *([None] * len(CLASHING)))


@pytest.fixture(scope="module")
def made():
    rng = random.Random(4)
    item = prose(rng, 30)
    good = {i: prose(rng, 40) for i in range(400) if i % 3}
    bad = {i: prose(rng, 40).upper().replace(" ", "!! ") for i in range(400) if i % 3 == 0}
    return item, good, bad


@pytest.fixture(scope="module")
def folder(spark, made, tmp_path_factory):
    item, good, bad = made
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [row(i, t, "abc"[i % 3] if i % 7 else None) for i, t in {**good, **bad}.items()]
    rows += [row(1000, good[1]), row(1001, good[1] + " more"), row(1002, None), row(1003, ""), row(1004, good[2] + f" {item} " + good[4]),
             row(None, good[5] + f" {item.upper()}"), row(None, good[7] + " " + good[8]), row(1005, " ".join(good.values()) * 3), row(10, good[10])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None), (2, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int(i in good), 0) for i in range(400)] + [(None, 1, 0), (5000, 0, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame):
    return [r.doc_id for r in frame.select("doc_id").collect()]


def test_quality_stage_drops_bad_and_keeps_good(spark, folder, docs, made):
    _, good, bad = made
    kept = jobs.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    left = set(ids(kept))
    assert len(left & set(good)) >= 0.97 * len(good) and len(left & set(bad)) <= 0.03 * len(bad)


def test_one_of_each_group_stays(spark, folder, docs):
    kept = jobs.keep_one_of_each(spark, docs, folder)
    left = ids(kept)
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(left) == {1000, 1001}
    assert left.count(None) == 2 and left.count(10) == 2  # rows without an id, and with a repeated one


def test_leaks_go_with_or_without_an_id(spark, folder, docs):
    kept = jobs.drop_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {1004}
    assert ids(kept).count(None) == 1 and kept.count() == docs.count() - 2


def test_mix_repeats_whole_documents(spark, folder, docs):
    mixed = jobs.mix(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs.unionByName(docs)).count() == 0


def test_whole_pipeline(spark, folder, docs):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and out.count() > 100
    assert not {1000, 1001, 1004} & set(ids(out))
    none = materialize(docs.limit(0), "no-documents")
    for _, stage in corpus_pipeline.STAGES:
        none = materialize(stage(spark, none, folder), "no-documents")
        assert none.count() == 0
