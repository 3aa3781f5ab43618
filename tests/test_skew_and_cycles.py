"""Hot keys and cyclic hierarchies give the same results as the plain statements.

The export below is the golden one plus made-up rows: one school holds more
than a third of all leads, one lead holds most adoption rows, one seller owns
most schools, a category has no name and two share one, and the geography has
a cycle, a self-loop and dangling parents.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from temporada import jobs
from temporada.operators import hierarchy
from temporada.plans import funnel, sql, summaries
from temporada.sources.checkpoints import checkpointed
from temporada.sources.schemas import TABLE_NAMES
from temporada.sources.tables import CrmTables
from tests import golden
from tests.model import Model

HOT = 900


def _hot_rows() -> dict[str, list[dict]]:
    rows = {k: list(v) for k, v in golden.ROWS.items()}
    rows["geo"] += [
        {"id": 500, "name": "Loop-A", "parent_id": 501},
        {"id": 501, "name": "Loop-B", "parent_id": 500},
        {"id": 502, "name": "Into-Loop", "parent_id": 500},
        {"id": 503, "name": "Self", "parent_id": 503},
        {"id": 504, "name": "Dangling", "parent_id": 9999},
    ]
    rows["partners"] += [
        {"id": HOT, "display_name": "Network", "state_id": 100, "user_id": 1,
         "administrative_dependency": "public"},
        {"id": 901, "display_name": "Looped", "state_id": 502, "user_id": 1,
         "administrative_dependency": None},
    ]
    leads = []
    for i in range(60):
        leads.append({"id": 10_000 + i, "partner_id": HOT, "season": 2024 + i % 2,
                      "stage_id": (4, 5, 3, 15, 1)[i % 5]})
    leads.append({"id": 20_000, "partner_id": 901, "season": 2025, "stage_id": 4})
    rows["leads"] += leads
    rows["categories"] += [{"id": 8, "name": "Math"}, {"id": 9, "name": None}]
    rows["products"] += [{"id": 8, "categ_id": 8}, {"id": 9, "categ_id": 9}]
    rows["own_adoptions"] += [{"lead_id": i, "cali_product_id": p} for i in (12, 10_001) for p in (8, 9)]
    rows["own_adoptions"] += [{"lead_id": 10_001, "cali_product_id": 1 + i % 4} for i in range(80)]
    rows["competitor_adoptions"] += [{"lead_id": 10_002 + 2 * i} for i in range(10)]
    rows["enrollment"] += [{"partner_id": HOT, "region": 1, "number_of_students": 10 * i} for i in range(5)]
    rows["enrollment"] += [{"partner_id": 901, "region": 500, "number_of_students": 5}]
    return rows


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot-export"))
    for name, rows in _hot_rows().items():
        golden.frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def duck(hot_folder):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{hot_folder}/{t}.parquet/*.parquet'")
    yield con
    con.close()


NAMES = [
    "enrollment_lead_fanout",
    "category_adoption_counts",
    "product_adoption_counts",
    "user_partner_right_join",
    "reference_integrity_counts",
    "geo_root_region",
    "partner_region_lookup",
]


@pytest.mark.parametrize("name", NAMES)
def test_hot_export_matches_reference_sql(spark, hot_folder, duck, name):
    got = Counter(tuple(r) for r in getattr(jobs, name)(spark, hot_folder).collect())
    expected = Counter(tuple(r) for r in duck.execute(sql.load(name)).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", ["product_adoption_counts", "category_adoption_counts"])
def test_more_adoptions_are_grouped_by_more_tasks(spark, hot_folder, duck, monkeypatch, name):
    monkeypatch.setattr(summaries, "TASK_ROWS", 10)
    report = getattr(jobs, name)(spark, hot_folder)
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    expected = Counter(tuple(r) for r in duck.execute(sql.load(name)).fetchall())
    assert Counter(tuple(r) for r in report.collect()) == expected


MODELLED = [
    "partner_season_snapshot",
    "seller_status_transitions",
    "category_status_transitions",
    "adoption_transition_history",
    "seller_name",
    "stage_sum_pivot",
    "stage_distinct_pivot",
    "stage_totals",
    "region_stage_funnel",
    "school_season_status",
    "flag_rollup",
    "compare_seasons",
    "compare_seasons_by_category",
    "category_transition_counts",
    "transition_label_counts",
    "seller_transition_counts",
    "seller_status_summary",
    "region_status_summary",
    "competitor_presence_by_region",
]


@pytest.mark.parametrize("name", MODELLED)
def test_hot_export_matches_the_plain_model(spark, hot_folder, name):
    got = Counter(tuple(r) for r in getattr(jobs, name)(spark, hot_folder).collect())
    assert got == Counter(getattr(Model(_hot_rows()), name)())


def test_cycles_and_dangling_parents(spark, hot_folder):
    roots = {r[0]: (r[1], r[2]) for r in jobs.geo_root_region(spark, hot_folder).collect()}
    assert roots[500] == (None, None) and roots[501] == (None, None)
    assert roots[502] == (None, None)
    assert roots[503] == (None, None)
    assert roots[504] == (504, 0)
    assert roots[100] == (1, 2)
    assert roots[20] == (2, 1)


def test_a_long_chain_of_places_resolves_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(hierarchy, "checkpointed", lambda df: rounds.append(1) or checkpointed(df))
    geo = spark.createDataFrame([(i, f"p{i}", i - 1 if i else None) for i in range(100)], "id long, name string, parent_id long")
    found = {r.id: (r.root_id, r.depth) for r in hierarchy.root_ancestors(geo).collect()}
    assert found == {i: (0, i) for i in range(100)}
    assert len(rounds) <= 8  # the parent links, then seven rounds


def test_pairs_of_a_dominant_school_spread_over_tasks(spark, hot_folder):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = CrmTables.from_folder(spark, hot_folder)
        pairs = funnel.enrollment_lead_fanout(t, t.season()).where(F.col("partner_id") == HOT)
        tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) > 2
    assert sum(r["count"] for r in tasks) == 5 * 30  # enrollment rows times leads of the season
