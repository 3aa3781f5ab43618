"""Many labels of other documents, many ids to drop, and texts that are mostly blank."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from temporada.llm import jobs, packing, quality, simhash, toxicity


def test_labels_of_other_documents_change_nothing(spark):
    pick = random.Random(1)
    good = [" ".join(pick.choice(["calm", "river", "stone", "light"]) + str(pick.randrange(99)) for _ in range(60)) for _ in range(90)]
    bad = ["### $$ !! rage" + "%| " * pick.randrange(20, 60) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 90), int(i >= 90)) for i in range(180)], "doc_id long, quality int, toxic int")
    others = spark.range(1000, 21_000).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    rules = [quality.learn(docs, table, rows=200) for table in (labels, labels.unionAll(others))]
    assert rules[0] and rules[0] == rules[1]
    chains = [toxicity.learn(docs, table, ("toxic",), rows=200) for table in (labels, labels.unionAll(others))]
    assert chains[0].features == chains[1].features and np.array_equal(chains[0].weights[0], chains[1].weights[0])


@pytest.mark.parametrize("sent", [0, 1000])
def test_duplicates_are_dropped_alike_with_and_without_a_shuffle(spark, monkeypatch, sent):
    monkeypatch.setattr(simhash, "SENT", sent)
    texts = [f"text number {i % 40} with some words of its own {i % 40 * 7919} {i % 40 * 104729}" for i in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (None, texts[0]), (None, "other"), (7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(simhash.without_near_duplicates(docs).collect(), key=str)
    assert left == sorted([r for r in docs.limit(40).collect()] + [r for r in docs.collect() if r.doc_id is None], key=str)


def test_ids_of_packed_pieces_are_the_tokenizers(spark):
    path = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    texts = ["a " + " " * 2_000_000 + "b", "short text", None, "many words " * 3000, "\n" * 150_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in packing.packed_documents(docs, path).collect()}
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = len(ids) % 2048 or 2048
        for start, end in zip([0, *range(first, len(ids), 2048)], [*range(first, len(ids) + 1, 2048)]):
            expected[i, start] = (end - start, zlib.crc32(ids[start:end].tobytes()))
    assert found == expected
