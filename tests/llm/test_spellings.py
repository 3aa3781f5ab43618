"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from temporada.llm import spellings
from temporada.llm.shared import lookup, stored

SCHEMA = "doc_id long, text string, word string, N long"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up(seed: int, count: int) -> list[str]:
    """Words of few syllables, and copies with one or two wrong letters."""
    pick = random.Random(seed)
    out = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab", "bababa", "abababa", "éàÀäöü", "éàÀäö÷"]
    while len(out) < count:
        word = "".join(pick.choice(["th", "an", "er", "ció", "a", "ß"]) for _ in range(pick.randrange(3, 8)))
        for _ in range(pick.randrange(3)):
            i = pick.randrange(len(word))
            word = pick.choice([word[:i] + word[i + 1 :], word[:i] + "e" + word[i:], word[:i] + "x" + word[i + 1 :]])
        out.append(word)
    return out


@pytest.mark.parametrize("longest_list", [0, 3, 256])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spellings, "LIST", longest_list)
    monkeypatch.setattr(spellings, "COMMON", 12)
    pick = random.Random(4)
    counts = Counter({w: pick.choice([4, 5, 6, 30, 200]) for w in made_up(1, 900)})
    rows = [(None, None), (1, ""), (2, "12 -- !")] + [(i, f"{w.upper() if w.isascii() else w}, " * n) for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    lower = Counter()
    for w, n in counts.items():
        lower[w.encode().lower().decode()] += n
    words = {w: n for w, n in lower.items() if len(w) >= 6 and n >= 5}
    forms, expected = {}, {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(v, w))
        forms[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        expected[w] = [forms[w], None, n, len(others), -others[0][0] if forms[w] else None]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        expected[w][1] = root
    found = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spellings.variants(docs).collect()}
    assert found == expected
    assert sum(f is not None and forms[f] is not None for f in forms.values()) > 3


def test_a_near_word_shares_one_of_the_rarest_grams():
    words = made_up(2, 700)
    common = Counter(f" {w} "[i : i + k] for w in words for k in range(2, 6) for i in range(len(w) + 3 - k))
    common = {g: n for g, n in common.items() if n > 10}
    for i, a in enumerate(words):
        for b in words[:i]:
            if near(a, b) and min(len(a), len(b)) >= 6:
                assert {g for _, g in spellings.rarest(a, common)} & {g for _, g in spellings.rarest(b, common)}


def test_an_empty_table_has_no_words(spark):
    assert spellings.variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tables_of_words_never_pass_through_the_driver(spark):
    words = stored(spark.createDataFrame([("colour", "color"), ("colours", "colour")], "word string, root string"))
    found = lookup(words, words.selectExpr("word as root", "root as next"), "root", "word")
    assert sorted(tuple(r) for r in found.collect()) == [("color", "colour", None), ("colour", "colours", "color")]
    docs = spark.createDataFrame([(1, "colours " * 5 + "colour " * 30, "x", 1)], SCHEMA)
    for df in (found, spellings.variants(docs)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_no_python_task_holds_the_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Colours, ÉCOLES écoles " * 60 + "short colour " * 4, "x", 1), (2, None, "x", 1)], SCHEMA)
    monkeypatch.setattr(type(docs), "mapInPandas", None)
    words = spellings.word_counts(docs)
    assert {r.word: r.n for r in words.collect()} == {"colours": 60, "Écoles": 60, "écoles": 60}
    monkeypatch.setattr(spellings, "COMMON", 1)
    found = Counter(f" {w} "[i : i + k] for w in ("colours", "Écoles", "écoles") for k in range(2, 6) for i in range(len(w) + 3 - k))
    assert spellings.common_grams(words) == {gram: n for gram, n in found.items() if n > 1}
