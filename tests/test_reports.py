"""The dashboard reports on the golden export: full expected outputs."""

from __future__ import annotations

import pytest

from temporada.functions.season import Season
from temporada.plans import categories, funnel, schools
from tests import golden


def _s() -> Season:
    return Season.of(golden.SEASON)

NULL = None

M, C = "Matrículas", "Colegios"
FUNNEL = {
    (M, "East", NULL, NULL, NULL, NULL, NULL),
    (M, "North", 200, 100, 100, NULL, 400),
    (M, "South", NULL, NULL, NULL, NULL, NULL),
    (C, "East", 0, 0, 0, 0, 0),
    (C, "North", 1, 1, 1, 0, 2),
    (C, "South", 0, 0, 0, 1, 1),
}

SNAPSHOT = {
    ("Alder", "North", 1, "public", 2024, "ana rojas", 1, 1),
    ("Alder", "North", 1, "public", 2025, "ana rojas", 1, 1),
    ("Birch", "North", 2, "private", 2024, "(no asignado)", 1, 1),
    ("Birch", "North", 2, "private", 2025, "(no asignado)", 0, 1),
    ("Cedar", "South", 3, "public", 2024, "(no asignado)", 0, 0),
    ("Cedar", "South", 3, "public", 2025, "(no asignado)", 0, 1),
    ("Dogwood", NULL, 4, NULL, 2025, "ana rojas", 1, 1),
    ("Elm", "South", 5, "private", 2024, "ana rojas", 1, 1),
}

SELLER_TRANSITIONS = [
    ("Alder", "North", "ana rojas", 1, "public", 1, 1, "Se mantiene adoptado"),
    ("Birch", "North", "(no asignado)", 2, "private", 2, 1, "De adoptado a no adoptado"),
    ("Cedar", "South", "(no asignado)", 3, "public", 2, 3, "De sin info a no adoptado"),
    ("Dogwood", NULL, "ana rojas", 4, NULL, 1, NULL, "De no adoptado a adoptado"),
    (NULL, NULL, NULL, NULL, NULL, NULL, 1, "De adoptado a sin info"),
]

CATEGORY_TRANSITIONS = [
    ("Alder", "North", "Math", 1, 1, 1, "Se mantiene adoptado"),
    ("Alder", "North", "Reading", 1, 2, 3, "De sin info a con info"),
    ("Birch", "North", "Math", 2, 2, 3, "De sin info a con info"),
    ("Birch", "North", "Reading", 2, 2, 3, "De sin info a con info"),
    ("Cedar", "South", "Math", 3, 2, 3, "De sin info a con info"),
    ("Cedar", "South", "Reading", 3, 2, 3, "De sin info a con info"),
    ("Dogwood", NULL, "Math", 4, 3, NULL, "Se mantiene sin info"),
    ("Dogwood", NULL, "Reading", 4, 1, NULL, "De no adoptado a adoptado"),
    (NULL, NULL, NULL, NULL, NULL, 1, "De adoptado a sin info"),
    (NULL, NULL, NULL, NULL, NULL, 3, "Se mantiene sin info"),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_region_stage_funnel(tables):
    df = funnel.region_stage_funnel(tables, _s())
    assert df.columns == [
        "Tipo",
        "región",
        "en propuesta_mat",
        "en negociacion_mat",
        "en calificación_mat",
        "sin informacion_mat",
        "total_mat",
    ]
    assert set(rows(df)) == FUNNEL


def test_stage_pivots_agree_with_funnel(tables):
    sums = {r[0]: r[1:] for r in rows(funnel.stage_sum_pivot(tables, _s()))}
    counts = {r[0]: r[1:] for r in rows(funnel.stage_distinct_pivot(tables, _s()))}
    totals = {r[0]: r[1:] for r in rows(funnel.stage_totals(tables, _s()))}
    for kind, region, *cells in FUNNEL:
        if kind == M:
            assert sums[region] == tuple(cells[:4]) and totals[region][0] == cells[4]
        else:
            assert counts[region] == tuple(cells[:4]) and totals[region][1] == cells[4]


def test_partner_season_snapshot_keeps_schools_without_seller(tables):
    assert set(rows(schools.partner_season_snapshot(tables, _s()))) == SNAPSHOT


def test_partner_season_roster_needs_an_existing_seller(tables):
    expected = {r for r in SNAPSHOT if r[0] != "Cedar"}
    assert set(rows(schools.partner_season_roster(tables, _s()))) == expected


def test_seller_status_transitions_in_order(tables):
    assert rows(schools.seller_status_transitions(tables, _s())) == SELLER_TRANSITIONS


def test_lapsed_identity_variant_keeps_last_season_identity(tables):
    out = rows(schools.seller_status_transitions(tables, _s(), keep_lapsed_identity=True))
    assert ("Elm", "South", "ana rojas", 5, "private", NULL, 1, "De adoptado a sin info") in out
    assert len(out) == len(SELLER_TRANSITIONS)


def test_category_status_transitions_in_order(tables):
    out = rows(categories.category_status_transitions(tables, _s()))
    assert out[:8] == CATEGORY_TRANSITIONS[:8]
    assert sorted(out[8:], key=str) == sorted(CATEGORY_TRANSITIONS[8:], key=str)


def test_category_lapsed_identity_keeps_category(tables):
    out = rows(categories.category_status_transitions(tables, _s(), keep_lapsed_identity=True))
    assert ("Elm", "South", "Math", 5, NULL, 1, "De adoptado a sin info") in out
    assert ("Elm", "South", "Reading", 5, NULL, 3, "Se mantiene sin info") in out


def test_category_season_snapshot(tables):
    out = set(rows(categories.category_season_snapshot(tables, _s())))
    assert len(out) == 8 * 2  # 8 school-seasons x 2 active categories (Art was last season)
    assert ("Dogwood", NULL, "Reading", 4, 2025, 1, 1) in out
    assert ("Dogwood", NULL, "Math", 4, 2025, 0, 0) in out
    assert ("Alder", "North", "Reading", 1, 2025, 0, 1) in out


@pytest.mark.parametrize(
    "flt",
    [[{"op": "IN", "val": ["Math"]}], [{"op": "LIKE", "val": "Ma%"}]],
)
def test_single_category_filter(tables, flt):
    pairs = {
        r[3]: (r[6], r[5]) for r in rows(schools.seller_status_transitions(tables, _s(), flt)) if r[3]
    }
    assert pairs == {1: (1, 1), 2: (3, 2), 3: (3, 2), 4: (NULL, 3)}
    assert len(rows(categories.category_status_transitions(tables, _s(), flt))) == 5


def test_filter_on_a_category_adopted_only_last_season(tables):
    flt = [{"op": "IN", "val": ["Art"]}]
    out = rows(schools.seller_status_transitions(tables, _s(), flt))
    assert sorted(((r[6], r[5]) for r in out), key=str) == sorted(
        [(3, 2), (1, 2), (3, 2), (NULL, 3), (3, NULL)], key=str
    )
    assert rows(categories.category_status_transitions(tables, _s(), flt)) == []


def test_in_filter_with_several_values_is_set_membership(tables):
    flt = [{"op": "IN", "val": ["Math", "Reading"]}]
    assert rows(categories.category_status_transitions(tables, _s(), flt)) == rows(
        categories.category_status_transitions(tables, _s())
    )


@pytest.mark.parametrize(
    "flt",
    [
        [{"op": "IN", "val": ["Math"]}, {"op": "LIKE", "val": "R%"}],
        [{"op": "LIKE", "val": "ma%"}],
    ],
)
def test_filters_that_pass_no_category(tables, flt):
    assert len(rows(schools.seller_status_transitions(tables, _s(), flt))) == 5
    assert rows(categories.category_status_transitions(tables, _s(), flt)) == []


def test_unsupported_filter_is_ignored_with_a_warning(tables):
    from temporada.functions.filters import IgnoredFilterWarning

    with pytest.warns(IgnoredFilterWarning):
        out = rows(schools.seller_status_transitions(tables, _s(), [{"op": "NOT IN", "val": ["Math"]}]))
    assert out == SELLER_TRANSITIONS


@pytest.mark.parametrize("company", [[], [{"id": 1, "crm_user_authorized_season": None}]])
def test_no_usable_season_gives_empty_reports(spark, company):
    t = golden.tables(spark, company=company)
    season = Season.from_company(t.company)
    assert funnel.region_stage_funnel(t, season).count() == 0
    assert schools.partner_season_roster(t, season).count() == 0
    assert schools.seller_status_transitions(t, season).count() == 0
    assert categories.category_status_transitions(t, season).count() == 0


def test_two_settings_rows_fail(spark):
    two = [{"id": 1, "crm_user_authorized_season": 2025}, {"id": 2, "crm_user_authorized_season": 2024}]
    t = golden.tables(spark, company=two)
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS|more than one"):
        schools.seller_status_transitions(t, Season.from_company(t.company)).collect()
