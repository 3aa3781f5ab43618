"""Laws that hold on any export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from temporada.functions.season import Season
from temporada.plans import categories, funnel, lookups, schools
from temporada.sources.tables import CrmTables
from tests import golden


@pytest.fixture(scope="module")
def export(spark, data_dir):
    t = CrmTables.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    return t, Season.from_company(t.company)


def _set(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_adoption_implies_information(export):
    t, s = export
    snap = schools.partner_season_snapshot(t, s)
    assert snap.where(F.col("tiene_adoption") > F.col("tiene_info")).count() == 0


def test_roster_is_part_of_the_snapshot(export):
    t, s = export
    roster = schools.partner_season_roster(t, s)
    assert roster.subtract(schools.partner_season_snapshot(t, s)).count() == 0


@pytest.mark.filterwarnings("ignore::UserWarning")
def test_filters_never_change_row_counts(export):
    t, s = export
    flt = [{"op": "IN", "val": ["Matemática", "Lenguaje"]}]
    assert schools.partner_season_roster(t, s, flt).count() == schools.partner_season_roster(t, s).count()
    assert (
        schools.seller_status_transitions(t, s, flt).count()
        == schools.seller_status_transitions(t, s).count()
    )


def test_repeated_evidence_changes_nothing(spark):
    t = golden.tables(spark)
    doubled = t.with_frames(
        own_adoptions=t.own_adoptions.unionAll(t.own_adoptions),
        competitor_adoptions=t.competitor_adoptions.unionAll(t.competitor_adoptions),
    )
    s = Season.of(golden.SEASON)
    assert _set(schools.seller_status_transitions(t, s)) == _set(
        schools.seller_status_transitions(doubled, s)
    )
    assert _set(categories.category_status_transitions(t, s)) == _set(
        categories.category_status_transitions(doubled, s)
    )


def test_distinct_total_lies_between_largest_cell_and_sum(export):
    t, s = export
    cells = {r[0]: r[1:] for r in funnel.stage_distinct_pivot(t, s).collect()}
    for region, total in ((r[0], r[2]) for r in funnel.stage_totals(t, s).collect()):
        assert max(cells[region]) <= total <= sum(cells[region])


def test_transition_rows_equal_schools_with_a_lead(export):
    t, s = export
    seen = (
        t.leads.where(F.col("season").between(s.prev, s.current))
        .join(t.partners.select(F.col("id").alias("partner_id")), "partner_id", "left_semi")
        .select("partner_id")
        .distinct()
        .count()
    )
    assert schools.seller_status_transitions(t, s).count() == seen


def test_reports_are_sorted_by_name_with_nulls_last(export):
    t, s = export
    names = [r[0] for r in schools.seller_status_transitions(t, s).collect()]
    present = [n for n in names if n is not None]
    assert names == present + [None] * (len(names) - len(present))
    assert present == sorted(present, key=lambda x: x.encode("utf-8"))
    rows = [(r[0], r[2]) for r in categories.category_status_transitions(t, s).collect()]
    key = [(n is None, (n or "").encode(), c is None, (c or "").encode()) for n, c in rows]
    assert key == sorted(key)
    by_name = [r[1] for r in lookups.schools_by_name(t).collect()]
    named = [n for n in by_name if n is not None]
    assert named == sorted(named, key=lambda x: x.encode("utf-8"))
    assert by_name[len(named):] == [None] * (len(by_name) - len(named))
