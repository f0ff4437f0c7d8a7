"""Stages from documents to tokens, on rows made up for the tests that share an id or have none."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_documents import prose

COLUMNS = "doc_id long, text string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], COLUMNS).repartition(3)


def kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    words = prose(100).split()
    text, near = " ".join(words), " ".join([*words[:-1], "changed"])
    other, lone = prose(50), prose(50)
    rows = [(3, text)] * 20 + [(5, text), (7, near), (None, near)] + [(3, other)] * 2 + [(None, lone)] * 3
    docs = table(spark, rows)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([(3, text), (3, other), (None, lone)], key=repr)


@pytest.fixture
def tables(spark, monkeypatch):
    held = {}
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda _spark, _folder, name: held[name])
    return held


def test_passages_are_found_in_rows_without_an_id(spark, tables):
    passage, clean = prose(30), prose(60)
    tables["benchmark"] = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = table(spark, [(None, f"{prose(20)} {passage}"), (None, clean), (4, passage), (4, clean)])
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, "")) == sorted([(None, clean), (4, clean)], key=repr)


def test_toxic_rows_without_an_id_are_dropped(spark, tables):
    """``zqxv`` stands for a toxic word."""
    rows = [(i, prose(20) + (" zqxv" if i % 2 else "")) for i in range(200)]
    tables["labels"] = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    clean = prose(20)
    docs = table(spark, [*rows, (None, clean), (None, clean + " zqxv")])
    assert [t for i, t in kept(corpus_pipeline.drop_toxic(spark, docs, "")) if i is None] == [clean]
