"""Jobs with side effects (loading, refreshing, streaming) and approximate counts."""

from __future__ import annotations

import inspect
import os
import shutil

import pytest
from pyspark.sql import functions as F

from temporada import jobs
from temporada.functions.season import AmbiguousSeason, Season
from temporada.plans import funnel, refresh
from temporada.plans.refresh import dashboard_refresh
from temporada.sources.load import load_crm_tables
from temporada.sources.schemas import TABLE_NAMES
from temporada.sources.tables import CrmTables, SchemaMismatch
from tests import golden


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_load_keeps_every_row_and_partitions_leads(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = _counts(load_crm_tables(spark, folder, "crm_load_test"))
    raw = {n: spark.read.parquet(f"{folder}/{n}.parquet").count() for n in TABLE_NAMES}
    assert first == raw
    parts = [c.name for c in spark.catalog.listColumns("leads", "crm_load_test") if c.isPartition]
    assert parts == ["season"]
    nulls = spark.table("crm_load_test.leads").where(F.col("season").isNull()).count()
    assert nulls == spark.read.parquet(f"{folder}/leads.parquet").where("season IS NULL").count()
    assert _counts(load_crm_tables(spark, folder, "crm_load_test")) == first


def test_reports_read_the_loaded_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    load_crm_tables(spark, folder, "crm_load_test2")
    loaded = CrmTables.from_catalog(spark, "crm_load_test2")
    raw = CrmTables.from_folder(spark, folder)
    from temporada.plans.schools import seller_status_transitions

    a = seller_status_transitions(loaded, Season.from_company(loaded.company)).collect()
    b = seller_status_transitions(raw, Season.from_company(raw.company)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_load_fails_on_a_mistyped_column(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for n in TABLE_NAMES:
        df = spark.read.parquet(f"{folder}/{n}.parquet")
        if n == "leads":
            df = df.withColumn("season", F.col("season").cast("string"))
        df.write.parquet(f"{scratch_dir}/{n}.parquet")
    with pytest.raises(SchemaMismatch, match="season"):
        load_crm_tables(spark, scratch_dir, "crm_bad")


def test_dashboard_refresh_writes_four_reports(spark):
    t = golden.tables(spark)
    counts = _counts(dashboard_refresh(spark, t, "dash_test"))
    assert counts == {
        "region_stage_funnel": 6,
        "partner_season_roster": 6,
        "seller_status_transitions": 5,
        "category_status_transitions": 10,
    }
    assert spark.table("dash_test.seller_status_transitions").count() == 5


def test_dashboard_refresh_applies_filters_to_the_category_report(spark):
    t, flt = golden.tables(spark), [{"op": "IN", "val": ["no such category"]}]
    counts = _counts(dashboard_refresh(spark, t, "dash_test4", flt))
    assert counts["category_status_transitions"] == 0
    assert counts["seller_status_transitions"] == 5
    adopted = spark.table("dash_test4.partner_season_roster").where("tiene_adoption = 1")
    assert adopted.isEmpty()


def test_a_failing_report_leaves_all_earlier_tables(spark, monkeypatch):
    t = golden.tables(spark)
    before = _counts(dashboard_refresh(spark, t, "dash_test5"))

    def broken(*args, **kwargs):
        return spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("x"))

    monkeypatch.setattr(refresh, "category_status_transitions", broken)
    with pytest.raises(Exception, match="made to fail"):
        dashboard_refresh(spark, golden.tables(spark, leads=[]), "dash_test5")
    assert {name: spark.table(f"dash_test5.{name}").count() for name in before} == before


def test_dashboard_refresh_with_two_settings_rows_replaces_nothing(spark):
    dashboard_refresh(spark, golden.tables(spark), "dash_test2")
    two = [{"id": 1, "crm_user_authorized_season": 2025}, {"id": 2, "crm_user_authorized_season": 2024}]
    with pytest.raises(AmbiguousSeason):
        dashboard_refresh(spark, golden.tables(spark, company=two), "dash_test2")
    assert spark.table("dash_test2.category_status_transitions").count() == 10


def test_dashboard_refresh_without_season_writes_empty_reports(spark):
    counts = _counts(dashboard_refresh(spark, golden.tables(spark, company=[]), "dash_test3"))
    assert set(counts.values()) == {0}


def _stream_equals_batch(spark, folder):
    result = jobs.lead_stage_counts_stream(spark, folder)
    leads = spark.read.parquet(f"{folder}/leads.parquet")
    batch = leads.groupBy("season", "stage_id").agg(F.count(F.lit(1)).alias("leads"))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_counts_a_folder_and_picks_up_added_files(spark, data_dir, scratch_dir):
    leads = spark.read.parquet(os.path.join(data_dir, "sf0.001", "leads.parquet"))
    first, second = leads.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{scratch_dir}/leads.parquet")
    _stream_equals_batch(spark, scratch_dir)
    second.write.mode("append").parquet(f"{scratch_dir}/leads.parquet")
    _stream_equals_batch(spark, scratch_dir)
    _stream_equals_batch(spark, scratch_dir)  # nothing new


def test_stream_counts_a_single_file_and_starts_afresh_when_it_is_replaced(spark, data_dir, scratch_dir):
    for data_set in ("sf0.001", "sf0.001", "sf0.01"):
        shutil.copyfile(os.path.join(data_dir, data_set, "leads.parquet"), f"{scratch_dir}/leads.parquet")
        _stream_equals_batch(spark, scratch_dir)


def test_dependencies_are_counted_without_regard_to_case_and_blanks(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    expected: dict = {}
    for r in jobs.seller_status_transitions(spark, folder).where("status_current is not null").collect():
        counts = expected.setdefault((r.adm_dep or "").strip(" ").lower() or None, [0, 0, 0, 0])
        counts[0] += 1
        counts[r.status_current] += 1
    assert {r[0]: list(r[1:]) for r in jobs.dependency_status_summary(spark, folder).collect()} == expected


def test_transition_labels_cover_every_pair(spark, data_dir):
    rows = jobs.transition_labels(spark, os.path.join(data_dir, "sf0.001")).collect()
    labels = {tuple(r)[:3]: r.status_change for r in rows}
    assert len(labels) == len(rows) == 2 * 10 * 10
    assert labels["seller", 1, 1] == "Se mantiene adoptado"
    assert labels["seller", None, 12] == "Otros casos"
    differing = {k[1:] for k in labels if labels[k] != labels["seller", *k[1:]]}
    assert differing == {(3, 2)}


def test_approximate_school_counts_within_five_percent(spark, data_dir):
    t = CrmTables.from_folder(spark, os.path.join(data_dir, "sf0.01"))
    s = Season.from_company(t.company)
    approx = {r[0]: r[1:] for r in funnel.region_school_counts_approx(t, s).collect()}
    exact = {r[0]: r[1:] for r in funnel.stage_distinct_pivot(t, s).collect()}
    totals = {r[0]: r[2] for r in funnel.stage_totals(t, s).collect()}
    assert approx.keys() == exact.keys()
    for region, cells in exact.items():
        for v, c in zip(approx[region], (*cells, totals[region])):
            assert abs(v - c) <= 0.05 * c


def test_every_job_takes_a_session_and_a_folder(spark, data_dir):
    found = [f for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")]
    assert jobs.seller_status_transitions in found
    for job in found:
        needed = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]
        assert (needed, inspect.signature(job).return_annotation) == (["spark", "folder"], "DataFrame"), job.__name__
    df = jobs.season_setting(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns == ["season", "prev_season"]


def test_reports_over_loaded_tables_prune_season_partitions(spark, data_dir):
    import io
    from contextlib import redirect_stdout

    from temporada.plans.schools import seller_status_transitions

    load_crm_tables(spark, os.path.join(data_dir, "sf0.001"), "crm_prune_test")
    t = CrmTables.from_catalog(spark, "crm_prune_test")
    out = io.StringIO()
    with redirect_stdout(out):
        seller_status_transitions(t, t.season()).explain(mode="formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(season" in plan
    assert "(season#" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_load_fails_on_a_missing_column(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for n in TABLE_NAMES:
        df = spark.read.parquet(f"{folder}/{n}.parquet")
        if n == "enrollment":
            df = df.drop("number_of_students")
        df.write.parquet(f"{scratch_dir}/{n}.parquet")
    with pytest.raises(SchemaMismatch, match="missing column number_of_students"):
        load_crm_tables(spark, scratch_dir, "crm_missing")


@pytest.mark.parametrize(
    "company,expected",
    [
        ([{"id": 1, "crm_user_authorized_season": 2025}], [(2025, 2024)]),
        ([], []),
        ([{"id": 1, "crm_user_authorized_season": None}], []),
    ],
)
def test_season_setting(spark, company, expected):
    from temporada.functions.season import season_setting

    t = golden.tables(spark, company=company)
    assert [tuple(r) for r in season_setting(t.company).collect()] == expected


def test_season_setting_fails_on_two_rows(spark):
    from temporada.functions.season import season_setting

    two = [{"id": 1, "crm_user_authorized_season": 2025}, {"id": 2, "crm_user_authorized_season": 2024}]
    t = golden.tables(spark, company=two)
    with pytest.raises(Exception, match="more than one settings row"):
        season_setting(t.company).collect()
    with pytest.raises(AmbiguousSeason):
        t.season()
