"""Phrases whose words keep together, against a count of all runs of words in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from temporada.llm import phrases

SCHEMA = "doc_id long, text string, lang string, Text string, n long"


def expected(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """The definition of ``collocations``, run by run."""
    times, total = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            times.update((lang or "und", *words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    often = {p: a for p, a in times.items() if a >= least}
    inner = {(p[0], *p[i : i + k]) for p, a in often.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1) if often[p[0], *p[i : i + k]] == a}
    out = []
    for (lang, *words), a in often.items():
        if len(words) > 1 and (lang, *words) not in inner:
            cuts = []
            for k in range(1, len(words)):
                left, right = times[lang, *words[:k]], times[lang, *words[k:]]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked = []
    for lang in {p[0] for p in out}:
        own = sorted(p for p in out if p[0] == lang)[:top]
        ranked += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (_, s, a, p, left, right) in enumerate(own, 1)]
    return sorted(ranked)


def rows(seed: int) -> list[tuple[str | None, str | None]]:
    pick = random.Random(seed)
    words = ["New", "york", "of", "the", "é", "É", "a b", "ice-cream", "x"]
    out = [(None, "en"), ("", None), (" \t ", "en"), ("of the " * 400, "en"), ("NEW york" * 3, None)]
    for _ in range(200):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(pick.randrange(40)))
        out.append((text, pick.choice(["en", "en", "de", None])))
    return out + out[-20:]


def test_phrases_match_a_plain_count(spark):
    given = rows(1)
    docs = spark.createDataFrame([(i % 50, *r, "x", 1) for i, r in enumerate(given)], SCHEMA)
    found = sorted(tuple(r) for r in phrases.collocations(docs, least=5, top=60).collect())
    assert found == expected(given, 5, 60)
    assert {r[0] for r in found} == {"en", "de", "und"}
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [3, 9])
def test_colliding_fingerprints_change_no_count(spark, bits):
    docs = spark.createDataFrame([(1, *r, "x", 1) for r in rows(2)], SCHEMA)
    whole, few = (sorted(phrases.phrase_counts(docs, 5, print_bits=b).collect()) for b in (64, bits))
    assert whole == few and len(whole) > 50


def test_long_texts_are_read_in_blocks(spark):
    docs = spark.createDataFrame([(1, "one two\n" * 300_000 + "one two " * 400_000, "en", "x", 1)], SCHEMA)
    counts = {r.phrase: r.n for r in phrases.phrase_counts(docs).collect()}
    assert (counts[""], counts["one two"], counts["two one"]) == (1_400_000, 700_000, 399_999)


def test_hashing_a_long_text_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([b"one two three\n" * 500_000])], ["text"])
    phrases._powers.cache_clear()
    tracemalloc.start()
    found = sum(len(phrases._words(text, np.zeros(len(rows), dtype=int), row_start).start) for text, rows, row_start in phrases._blocks(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1_500_000 and peak < 60e6
