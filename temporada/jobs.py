"""Ready-to-run jobs: each takes a Spark session and the folder holding the
CRM export (``<folder>/<table>.parquet``) and returns the job's DataFrame.

The season is read from the export's ``company`` table once and enters the
plans as a literal: season filters are then pushed into the Parquet scans and prune
season partitions. Two settings rows fail the job before any work starts.
These functions are thin: each one loads the typed tables and calls the
report or operator that does the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from temporada.functions.filters import Filter
from temporada.functions.season import Season, season_setting as read_season_setting
from temporada.operators.evidence import active_categories as active_category_names
from temporada.plans import (
    assignment,
    categories,
    cleanup,
    duplicates,
    enrollment,
    forecast,
    funnel,
    leads,
    lookups,
    retention,
    schools,
    summaries,
    trends,
    validation,
)
from temporada.plans.refresh import dashboard_refresh as refresh_reports
from temporada.sources.load import load_crm_tables
from temporada.sources.tables import CrmTables
from temporada.streaming.lead_stage_counts import run_lead_stage_counts, source_key, state_root

# Database names used by the jobs that write catalog tables.
CRM_DATABASE = "crm"
DASHBOARD_DATABASE = "crm_dashboard"
CLEAN_DATABASE = "crm_clean"


def _load(spark: SparkSession, folder: str) -> tuple[CrmTables, Season]:
    t = CrmTables.from_folder(spark, folder)
    return t, t.season()


# --- regional funnel -------------------------------------------------------


def stage_sum_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Students per region name and tracked stage, current season."""
    t, s = _load(spark, folder)
    return funnel.stage_sum_pivot(t, s)


def stage_distinct_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct schools per region name and tracked stage, current season."""
    t, s = _load(spark, folder)
    return funnel.stage_distinct_pivot(t, s)


def stage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Students and distinct schools per region name over all tracked stages."""
    t, s = _load(spark, folder)
    return funnel.stage_totals(t, s)


def region_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel report: a student row and a school row per region."""
    t, s = _load(spark, folder)
    return funnel.region_stage_funnel(t, s)


def region_school_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct schools per region name and tracked stage."""
    t, s = _load(spark, folder)
    return funnel.region_school_counts_approx(t, s)


def enrollment_lead_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows paired with the school's current-season leads."""
    t, s = _load(spark, folder)
    return funnel.enrollment_lead_fanout(t, s)


# --- school reports --------------------------------------------------------


def school_season_status(spark: SparkSession, folder: str) -> DataFrame:
    """Adoption status of each school in S and S-1."""
    t, s = _load(spark, folder)
    return schools.school_season_status(t, s)


def partner_season_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per school and season of the window with seller and flags."""
    t, s = _load(spark, folder)
    return schools.partner_season_snapshot(t, s)


def partner_season_roster(
    spark: SparkSession, folder: str, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """The snapshot for schools whose seller account exists."""
    t, s = _load(spark, folder)
    return schools.partner_season_roster(t, s, filters)


def partner_season_roster_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """The roster with own adoption counted only in Matemática or Lenguaje."""
    t, s = _load(spark, folder)
    return schools.partner_season_roster(t, s, [{"op": "IN", "val": ["Matemática", "Lenguaje"]}])


def compare_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's status in S beside S-1."""
    t, s = _load(spark, folder)
    return schools.compare_seasons(t, s)


def seller_status_transitions(
    spark: SparkSession, folder: str, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """Per school, status in S and S-1 and the change label, by name."""
    t, s = _load(spark, folder)
    return schools.seller_status_transitions(t, s, filters)


def seller_status_transitions_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Seller transitions counting own adoption only in categories named Ciencias...

    The second filter uses an unsupported operator and is ignored with a warning.
    """
    t, s = _load(spark, folder)
    flt = [{"op": "LIKE", "val": "Ciencias%"}, {"op": "NOT IN", "val": ["Artes"]}]
    return schools.seller_status_transitions(t, s, flt)


def seller_status_transitions_lapsed_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Seller transitions where schools lost since last season keep their identity."""
    t, s = _load(spark, folder)
    return schools.seller_status_transitions(t, s, keep_lapsed_identity=True)


# --- season planning -------------------------------------------------------


def competitor_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and competitor, schools seen and those that gave up own products."""
    return trends.competitor_displacement(CrmTables.from_folder(spark, folder))


def student_reach_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and season, students and schools and how many own products reach."""
    return trends.student_reach_by_region(CrmTables.from_folder(spark, folder))


def season_pace_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month, leads and schools so far in S beside S-1."""
    t, s = _load(spark, folder)
    return trends.season_pace_by_region(t, s)


def category_cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    """Per adopting school, the categories it lacks, the likeliest first."""
    t, s = _load(spark, folder)
    return trends.category_cross_sell(t, s)


def adoption_renewal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per school, how likely it adopts own products in S and in S+1."""
    t = CrmTables.from_folder(spark, folder)
    return forecast.adoption_renewal_forecast(t, t.season_value())


def renewal_forecast_test(spark: SparkSession, folder: str) -> DataFrame:
    """How the forecast for S compares with what happened."""
    t = CrmTables.from_folder(spark, folder)
    return forecast.forecast_test(t, t.season_value())


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more own products that many schools adopt together."""
    t, s = _load(spark, folder)
    return retention.product_bundles(t, s)


def adoption_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How many seasons in a row schools stay adopters."""
    t, s = _load(spark, folder)
    return retention.adoption_survival(t, s)


def seller_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """A seller for every school without one, close by where possible."""
    return assignment.seller_assignment(CrmTables.from_folder(spark, folder))


# --- category reports ------------------------------------------------------


def category_grid(spark: SparkSession, folder: str) -> DataFrame:
    """School-seasons of the window x active categories."""
    t, s = _load(spark, folder)
    return categories.category_grid(t, s)


def category_season_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Both flags per school, season and active category."""
    t, s = _load(spark, folder)
    return categories.category_season_snapshot(t, s)


def compare_seasons_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and active category, status in S beside S-1."""
    t, s = _load(spark, folder)
    return categories.compare_seasons_by_category(t, s)


def category_status_transitions(
    spark: SparkSession, folder: str, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """Per school and active category, statuses and change label, sorted."""
    t, s = _load(spark, folder)
    return categories.category_status_transitions(t, s, filters)


def category_status_transitions_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Category transitions for the categories named Matemática, Inglés or Historia."""
    t, s = _load(spark, folder)
    flt = [{"op": "IN", "val": ["Matemática", "Inglés", "Historia"]}]
    return categories.category_status_transitions(t, s, flt)


def category_status_transitions_like_only(spark: SparkSession, folder: str) -> DataFrame:
    """Category transitions for the categories whose name ends in a percent sign."""
    t, s = _load(spark, folder)
    return categories.category_status_transitions(t, s, [{"op": "LIKE", "val": "%_\\%"}])


def category_status_transitions_stacked_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Category transitions under an IN list and a LIKE pattern together."""
    t, s = _load(spark, folder)
    flt = [
        {"op": "IN", "val": ["Matemática", "matemática", "Matemática 100%", "Lenguaje_Comunicación"]},
        {"op": "LIKE", "val": "Mat%"},
    ]
    return categories.category_status_transitions(t, s, flt)


def category_status_transitions_lapsed_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Category transitions where unmatched last-season rows keep their identity."""
    t, s = _load(spark, folder)
    return categories.category_status_transitions(t, s, keep_lapsed_identity=True)


def category_adoption_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per window lead and active category, whether the lead adopted it."""
    t, s = _load(spark, folder)
    return categories.category_adoption_flag(t, s)


# --- leads and evidence ----------------------------------------------------


def season_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Current and previous season from the settings table."""
    t = CrmTables.from_folder(spark, folder)
    return read_season_setting(t.company)


def season_slice(spark: SparkSession, folder: str) -> DataFrame:
    """All leads of the current season."""
    t, s = _load(spark, folder)
    return leads.current_season_leads(t, s)


def season_window(spark: SparkSession, folder: str) -> DataFrame:
    """All leads of the current and previous season."""
    t, s = _load(spark, folder)
    return leads.window_season_leads(t, s)


def stage_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Leads of any season in one of the tracked stages."""
    t = CrmTables.from_folder(spark, folder)
    return leads.tracked_stage_leads(t)


def school_season_lead_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Leads per school and season of the window."""
    t, s = _load(spark, folder)
    return leads.school_season_lead_counts(t, s)


def own_adoption_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per window lead, whether it has own adoption evidence."""
    t, s = _load(spark, folder)
    return leads.own_adoption_flag(t, s)


def any_evidence_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per window lead, whether it carries any information."""
    t, s = _load(spark, folder)
    return leads.any_evidence_flag(t, s)


def flag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and season (all seasons), lead count and adoption flags."""
    t = CrmTables.from_folder(spark, folder)
    return leads.flag_rollup(t)


def seller_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller account, schools and their leads in S and S-1."""
    t, s = _load(spark, folder)
    return leads.seller_portfolio(t, s)


def active_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category names adopted on some lead of the current season."""
    t, s = _load(spark, folder)
    return active_category_names(t, s)


# --- lookups ---------------------------------------------------------------


def category_filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Categories named Matemática, Inglés or Ciencias Naturales."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.categories_in(t, ["Matemática", "Inglés", "Ciencias Naturales"])


def category_filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose name matches 'Mat%'."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.categories_like(t, "Mat%")


def category_filter_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Categories passing an IN list and a LIKE pattern; an '=' filter is ignored."""
    t = CrmTables.from_folder(spark, folder)
    flt = [
        {"op": "IN", "val": ["Matemática", "Matemática 100%", "Lenguaje", "Lenguaje_Comunicación"]},
        {"op": "LIKE", "val": "Lenguaje_%"},
        {"op": "=", "val": "Historia"},
    ]
    return lookups.categories_passing(t, flt)


def category_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Own adoption rows in the categories named Matemática or Historia."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.category_semi_join(t, [{"op": "IN", "val": ["Matemática", "Historia"]}])


def seller_name(spark: SparkSession, folder: str) -> DataFrame:
    """Readable seller name of every account."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.seller_names(t)


def login_blank_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, whether the login is missing, empty or usable."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.login_blank_check(t)


def schools_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """All schools ordered by name, NULL names last."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.schools_by_name(t)


def user_partner_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with its schools; accounts without schools once."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.users_with_schools(t)


def adoption_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every own adoption row with its product's category."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.adoption_category_lookup(t)


def partner_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's region, two links above its place."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.partner_region_lookup(t)


def geo_root_region(spark: SparkSession, folder: str) -> DataFrame:
    """Topmost ancestor and depth of every place."""
    t = CrmTables.from_folder(spark, folder)
    return lookups.geo_root_region(t)


# --- summaries -------------------------------------------------------------


def transition_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per status change of the seller transition report."""
    t, s = _load(spark, folder)
    return summaries.transition_label_counts(t, s)


def seller_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per seller and status change."""
    t, s = _load(spark, folder)
    return summaries.seller_transition_counts(t, s)


def seller_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per seller by current status."""
    t, s = _load(spark, folder)
    return summaries.seller_status_summary(t, s)


def dependency_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per administrative dependency by current status."""
    t, s = _load(spark, folder)
    return summaries.dependency_status_summary(t, s)


def transition_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The change label of every pair of statuses, in both report variants."""
    return summaries.transition_labels(CrmTables.from_folder(spark, folder))


def region_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per region by current status."""
    t, s = _load(spark, folder)
    return summaries.region_status_summary(t, s)


def category_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per active category and status change."""
    t, s = _load(spark, folder)
    return summaries.category_transition_counts(t, s)


def competitor_presence_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and season, schools with leads, competitor info and own adoption."""
    t, s = _load(spark, folder)
    return summaries.competitor_presence_by_region(t, s)


def adoption_transition_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every season beside its predecessor, per school."""
    t = CrmTables.from_folder(spark, folder)
    return summaries.adoption_transition_history(t)


def category_adoption_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Schools, leads and adoption rows per category name and season."""
    t = CrmTables.from_folder(spark, folder)
    return summaries.category_adoption_counts(t)


def product_adoption_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Adoption rows, leads, schools and quantity per product and season."""
    t = CrmTables.from_folder(spark, folder)
    return summaries.product_adoption_counts(t)


def reference_integrity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with missing values or dangling references, per check."""
    t = CrmTables.from_folder(spark, folder)
    return validation.reference_integrity_counts(t)


def adoption_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What adopted own products are worth, by season, region and category."""
    return trends.adoption_value_summary(CrmTables.from_folder(spark, folder))


def school_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Schools that were entered twice."""
    return duplicates.school_duplicates(CrmTables.from_folder(spark, folder))


def lead_enrollment_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every lead with the size its school was last known to have."""
    return enrollment.lead_enrollment_asof(CrmTables.from_folder(spark, folder))


def enrollment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly student numbers beside the school's own trend."""
    return enrollment.enrollment_outliers(CrmTables.from_folder(spark, folder))


# --- jobs that write -------------------------------------------------------


def crm_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean leads and adoptions into the ``crm_clean`` database; one outcome per lead."""
    return cleanup.clean_export(CrmTables.from_folder(spark, folder), CLEAN_DATABASE)


def crm_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw export into typed tables of the ``crm`` database."""
    return load_crm_tables(spark, folder, CRM_DATABASE)


def dashboard_refresh(
    spark: SparkSession, folder: str, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """Write the four dashboard reports, under category ``filters``, into the ``crm_dashboard`` database."""
    return refresh_reports(spark, CrmTables.from_folder(spark, folder), DASHBOARD_DATABASE, filters)


def lead_stage_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export's leads into a table of running counts per season and stage.

    State lives under the session's checkpoint folder and the table in the
    ``crm_stream`` database, both named by the source, so a rerun resumes
    instead of counting again.
    """
    source = folder.rstrip("/") + "/leads.parquet"
    key = source_key(source)
    base = f"{state_root(spark)}/lead_stage_counts/{key}"
    return run_lead_stage_counts(spark, source, base, "crm_stream", f"lead_stage_counts_{key}")
