"""Column functions: seller names, statuses, change labels and category filters."""

from __future__ import annotations

import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from temporada.functions.filters import (
    IgnoredFilterWarning,
    category_predicate,
    filter_like,
    like_pattern,
)
from temporada.functions.seller import UNASSIGNED, login_is_usable, seller_name
from temporada.functions.status import (
    CATEGORY_LABELS,
    OTHER_CASES,
    SELLER_LABELS,
    adoption_status,
    transition_label,
)

# Logins below are made up for the tests.
LOGINS = [
    ("ana.rojas@example.com", "ana rojas"),
    ("Ana.Maria.Rojas@example.com", "Ana Maria.Rojas"),
    (".ana@example.com", " ana"),
    ("ana.@example.com", "ana "),
    (" ana.rojas@example.com ", " ana rojas"),
    ("josé.núñez@aula.test", "josé núñez"),
    (None, UNASSIGNED),
    ("", UNASSIGNED),
    ("admin", UNASSIGNED),
    ("ana.rojas", UNASSIGNED),
    ("ana@localhost", UNASSIGNED),
    ("admin@example.com", UNASSIGNED),
]


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_seller_names(spark):
    got = _one(spark, seller_name(F.col("login")), "login string", [l for l, _ in LOGINS])
    assert got == [n for _, n in LOGINS]


def _model(login):
    if not login or "." not in login or "@" not in login:
        return UNASSIGNED
    d, a = login.index("."), login.index("@")
    if a < d:
        return UNASSIGNED
    return login[:d] + " " + login[d + 1 : a]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab.@é ", max_size=8)), max_size=20))
def test_seller_name_matches_a_plain_model(spark, logins):
    got = _one(spark, seller_name(F.col("login")), "login string", logins)
    assert got == [_model(x) for x in logins]


def test_login_usable_is_never_null(spark):
    got = _one(spark, login_is_usable(F.col("login")), "login string", [None, "", "a.b@c", "a@b"])
    assert got == [False, False, True, False]


def test_adoption_status(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 1)], "info int, adopt int")
    got = [r[0] for r in df.select(adoption_status(F.col("info"), F.col("adopt"))).collect()]
    assert got == [1, 2, 3, 3]


@pytest.mark.parametrize("variant,labels", [("seller", SELLER_LABELS), ("category", CATEGORY_LABELS)])
def test_every_label_cell_and_the_fallback(spark, variant, labels):
    pairs = list(labels) + [(4, 1)]
    df = spark.createDataFrame(pairs, "prev int, cur int")
    got = df.select(transition_label(F.col("prev"), F.col("cur"), variant)).collect()
    assert [r[0] for r in got] == [labels[p] for p in labels] + [OTHER_CASES]


def test_variants_differ_only_on_three_to_two():
    diff = {k for k in SELLER_LABELS if SELLER_LABELS[k] != CATEGORY_LABELS[k]}
    assert diff == {(3, 2)}


NAMES = ["Matemática", "matemática", "Inglés", "Inglés ", "Matemática 100%", "Lenguaje",
         "Lenguaje_Comunicación", None]


def _passing(spark, filters):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    return [r[0] for r in df.where(category_predicate(F.col("name"), filters)).collect()]


def test_in_filter_is_exact(spark):
    assert _passing(spark, [{"op": "IN", "val": ["Matemática", "Inglés"]}]) == ["Matemática", "Inglés"]


def test_empty_in_list_matches_nothing(spark):
    assert _passing(spark, [{"op": "IN", "val": []}]) == []


def test_like_is_case_sensitive_and_whole_name(spark):
    assert _passing(spark, [{"op": "LIKE", "val": "Mat%"}]) == ["Matemática", "Matemática 100%"]
    assert _passing(spark, [{"op": "LIKE", "val": "Lenguaje_%"}]) == ["Lenguaje_Comunicación"]


def test_no_filter_keeps_null_names(spark):
    assert _passing(spark, []) == NAMES


def test_stacked_filters_and_ignored_operator(spark):
    flt = [
        {"op": "IN", "val": ["Matemática", "Matemática 100%", "Lenguaje", "Lenguaje_Comunicación"]},
        {"op": "LIKE", "val": "Lenguaje_%"},
        {"op": "=", "val": "Historia"},
    ]
    with pytest.warns(IgnoredFilterWarning):
        assert _passing(spark, flt) == ["Lenguaje_Comunicación"]


def test_like_escapes(spark):
    assert like_pattern("100\\%") == "100\\%"
    assert like_pattern("a\\b") == "ab"
    df = spark.createDataFrame([("100%",), ("1000",), ("ab",)], "name string")
    assert [r[0] for r in df.where(filter_like(F.col("name"), "100\\%")).collect()] == ["100%"]
    assert [r[0] for r in df.where(filter_like(F.col("name"), "a\\b")).collect()] == ["ab"]


def test_known_operators_do_not_warn(spark):
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        _passing(spark, [{"op": "in", "val": ["Lenguaje"]}, {"op": "LIKE", "val": "L%"}])
