"""Benchmark passages in documents, against a search of every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from temporada.llm import contamination

DOCS = "doc_id long, text string, TEXT string, window string"
ITEMS = "item_id long, text string, size int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple]) -> tuple:
    own, hit, ids = words(text), set(), set()
    for item_id, passage in items:
        item = words(passage)
        size = min(10, len(item))
        for window in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) == window:
                    hit.update(range(i, i + size))
                    ids.update([str(item_id)] if item_id is not None else [])
    return len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("small", [True, False])
def test_hits_match_a_search_of_every_window(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(contamination, "is_small", lambda table: False)
    pick = random.Random(1)
    some = lambda n: " ".join(pick.choice(["The", "of", "Écu", "a1", "x", "écu", "und"]) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([1, 2, 4, 5, 9, 10, 11, 30, 30, 14])]
    items += [(10, "rare word"), (11, None), (12, " . "), (None, some(12)), (13, items[7][1]), items[8], (14, "x " * 25)]
    texts = [None, "", "...", some(3), "rare-word", "Rare word rare WORD", "rare word", "x " * 400, items[7][1]]
    for _ in range(60):
        passage = (pick.choice(items)[1] or "").split(" ")
        cut = pick.randrange(len(passage))
        texts.append(f"{some(pick.randrange(9))}, {' '.join(passage[cut // 2:])}\n{some(pick.randrange(9))}")
    texts += texts[-30:]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    table = spark.createDataFrame([(*r, 1) for r in items], ITEMS)
    found = {r[0]: tuple(r[1:]) for r in contamination.contaminated(docs, table).collect()}
    assert found == {i: expected(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here", "x", "y")], DOCS)
    items = spark.createDataFrame([(1, "some words here", 1)], ITEMS)
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in contamination.contaminated(docs, items.limit(0)).collect()] == [False]
