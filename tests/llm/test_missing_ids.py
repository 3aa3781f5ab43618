"""Rows without an id, and ids too large for a floating-point number, in every operator that carries ids."""

from __future__ import annotations

import numpy as np
import pytest

from temporada.llm import jobs, mixing, neighbours, packing, quality, simhash, toxicity, warc
from temporada.llm.shared import shared_folder

LARGE = (1 << 60) + 1
IDS = [None, LARGE, None, LARGE + 2, 7]
TEXTS = ["same text here", "same text here", None, "another one", ""]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in zip(IDS, TEXTS)], "doc_id long, text string, source string")


def ids(df, column="doc_id"):
    return sorted((r[column] for r in df.collect()), key=str)


def test_documents_keep_their_ids(docs):
    expected = sorted(IDS, key=str)
    chain = toxicity.Chain(("toxic",), {}, (np.array([-30.0]),))
    assert ids(simhash.near_duplicates(docs)) == expected
    assert ids(packing.packed_documents(docs, jobs.tokenizer_file())) == expected
    assert ids(mixing.mixture_plan(docs)) == expected
    assert ids(quality.judged(docs, ())) == expected
    assert ids(toxicity.scored(docs, chain)) == expected


def test_documents_without_an_id_are_not_lost_as_duplicates(docs):
    assert ids(simhash.without_near_duplicates(docs)) == sorted([None, None, LARGE, LARGE + 2, 7], key=str)


def test_archived_pages_without_an_id(spark):
    pages = spark.createDataFrame([(i, "u", t) for i, t in zip(IDS, TEXTS)], "page_id long, url string, html string")
    rows = warc.archived_pages(pages, shared_folder(spark), "2026-01-01T00:00:00Z").collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in rows), key=str) == sorted(
        [(None, "revisit", LARGE), (LARGE, "response", None), (None, "revisit", 7), (LARGE + 2, "response", None), (7, "response", None)],
        key=str,
    )


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(None, [9.0, 9.0]), (20, [1.0, 0.0]), (LARGE, [1.0, 1.0]), (None, [1.0, 2.0])]
    found = neighbours.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert [(r.query_id, r.vec_id) for r in found.collect()] == [(20, LARGE)]


def test_repeated_texts_of_a_labelled_document_count_once(spark):
    docs = spark.createDataFrame([(1, f"word{i}") for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    assert quality.learn(docs, labels) == ()
    assert toxicity.learn(docs, labels, ("quality",)).features == {}
