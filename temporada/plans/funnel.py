"""The regional sales-stage funnel: students and schools per region and stage.

Base rows pair every enrollment row of a school with every one of its
current-season leads in a known stage, where the enrollment row names an
existing region. Students are therefore counted once per matching lead,
and the enrollment year plays no part.

The base rows are never built. Both sides are first reduced per school:
enrollment to (school, region name) with its student sum, leads to one
row per school with a lead count per tracked stage. A cell is then the sum
of ``students x leads in the stage`` over schools, and a distinct-school
count is the number of schools with such leads. This needs no fan-out
join, no count-distinct (hence no ``Expand`` multiplying rows), and every
aggregate is partial before its shuffle, so a school holding a third of
all leads collapses to one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.functions.season import Season
from temporada.operators.seasons import season_slice
from temporada.sources.tables import CrmTables

# Tracked stages in report order: proposal, negotiation, qualification, no information.
TRACKED_STAGES: tuple[int, ...] = (4, 5, 3, 15)

# A school with more than this share of all leads is split over several tasks.
HEAVY_SHARE = 0.001

# Column names of the funnel report, in order: the kind of figure, the
# region, one column per tracked stage, and the total.
FUNNEL_KIND = "Tipo"
FUNNEL_REGION = "región"
FUNNEL_STAGE_COLUMNS: tuple[str, ...] = (
    "en propuesta_mat",
    "en negociacion_mat",
    "en calificación_mat",
    "sin informacion_mat",
)
FUNNEL_TOTAL = "total_mat"
# Values of the kind column: student sums, then distinct schools.
FUNNEL_STUDENTS = "Matrículas"
FUNNEL_SCHOOLS = "Colegios"


def school_regions(t: CrmTables) -> DataFrame:
    """(partner_id, region_name, students, enrollment_rows) per school and region name.

    Only enrollment rows whose region exists; region ids sharing a name merge.
    ``students`` is NULL when every student count is NULL.
    """
    geo = t.small(t.geo.select(F.col("id").alias("_gid"), F.col("name").alias("region_name")), "geo")
    enr = t.enrollment.where(F.col("partner_id").isNotNull())
    return (
        enr.join(geo, enr["region"] == geo["_gid"])
        .groupBy("partner_id", "region_name")
        .agg(
            F.sum("number_of_students").alias("students"),
            F.count(F.lit(1)).alias("enrollment_rows"),
        )
    )


def current_stage_leads(t: CrmTables, season: Season) -> DataFrame:
    """Current-season leads whose stage exists: (id, partner_id, stage_id)."""
    stages = t.small(t.stages.select(F.col("id").alias("_sid")), "stages")
    leads = season_slice(t.leads, season).select("id", "partner_id", "stage_id")
    return leads.join(stages, leads["stage_id"] == stages["_sid"]).drop("_sid")


def school_stage_counts(
    t: CrmTables, season: Season, stages: Sequence[int] = TRACKED_STAGES
) -> DataFrame:
    """Per school: ``n_<stage>`` current-season leads per tracked stage and ``n_tracked``."""
    leads = current_stage_leads(t, season).where(F.col("partner_id").isNotNull())
    counts = [F.count(F.when(F.col("stage_id") == k, 1)).alias(f"n_{k}") for k in stages]
    tracked = F.count(F.when(F.col("stage_id").isin(list(stages)), 1)).alias("n_tracked")
    return leads.groupBy("partner_id").agg(*counts, tracked)


def _cells(t: CrmTables, season: Season, stages: Sequence[int]) -> DataFrame:
    return school_regions(t).join(school_stage_counts(t, season, stages), "partner_id")


def _students(n: str) -> Column:
    return F.sum(F.when(F.col(n) > 0, F.col("students") * F.col(n)))


def _schools(n: str) -> Column:
    return F.count(F.when(F.col(n) > 0, 1))


def stage_sum_pivot(t: CrmTables, season: Season, stages: Sequence[int] = TRACKED_STAGES) -> DataFrame:
    """Per region name: students summed per tracked stage; an empty cell is NULL."""
    return (
        _cells(t, season, stages)
        .groupBy(F.col("region_name").alias("region"))
        .agg(*[_students(f"n_{k}").alias(f"stage_{k}") for k in stages])
    )


def stage_distinct_pivot(
    t: CrmTables, season: Season, stages: Sequence[int] = TRACKED_STAGES
) -> DataFrame:
    """Per region name: distinct schools per tracked stage; an empty cell is 0."""
    return (
        _cells(t, season, stages)
        .groupBy(F.col("region_name").alias("region"))
        .agg(*[_schools(f"n_{k}").alias(f"stage_{k}") for k in stages])
    )


def stage_totals(t: CrmTables, season: Season, stages: Sequence[int] = TRACKED_STAGES) -> DataFrame:
    """Per region name: students and distinct schools over the tracked stages together."""
    return (
        _cells(t, season, stages)
        .groupBy(F.col("region_name").alias("region"))
        .agg(
            _students("n_tracked").alias("total_students"),
            _schools("n_tracked").alias("total_schools"),
        )
    )


def region_stage_funnel(t: CrmTables, season: Season) -> DataFrame:
    """The funnel report: per region, a student row and a school row across the
    tracked stages and their total. Unordered."""
    stages = TRACKED_STAGES
    wide = (
        _cells(t, season, stages)
        .groupBy(F.col("region_name").alias("_region"))
        .agg(
            *[_students(f"n_{k}").alias(f"s_{k}") for k in stages],
            _students("n_tracked").alias("s_total"),
            *[_schools(f"n_{k}").alias(f"c_{k}") for k in stages],
            _schools("n_tracked").alias("c_total"),
        )
    )
    names = [*FUNNEL_STAGE_COLUMNS, FUNNEL_TOTAL]

    def block(kind: str, prefix: str) -> Column:
        values = [F.col(f"{prefix}_{k}") for k in stages] + [F.col(f"{prefix}_total")]
        return F.struct(
            F.lit(kind).alias(FUNNEL_KIND),
            F.col("_region").alias(FUNNEL_REGION),
            *[v.cast("bigint").alias(n) for v, n in zip(values, names)],
        )

    return wide.select(F.inline(F.array(block(FUNNEL_STUDENTS, "s"), block(FUNNEL_SCHOOLS, "c"))))


def region_school_counts_approx(
    t: CrmTables, season: Season, stages: Sequence[int] = TRACKED_STAGES
) -> DataFrame:
    """Distinct schools per region name and tracked stage, and in total, as doubles.

    Readers may rely on five percent only. The cells hold one row per school
    and region already, so an exact count costs no more than a sketch.
    """
    return (
        _cells(t, season, stages)
        .groupBy(F.col("region_name").alias("region"))
        .agg(
            *[_schools(f"n_{k}").cast("double").alias(f"stage_{k}") for k in stages],
            _schools("n_tracked").cast("double").alias("total"),
        )
    )


def _heavy_schools(leads: DataFrame) -> DataFrame:
    """(partner_id, parts) of the schools with more than HEAVY_SHARE of all ``leads``.

    There are fewer than ``1 / HEAVY_SHARE`` of them, so the result is small
    however many leads there are.
    """
    most = leads.agg(F.count(F.lit(1)) * F.lit(HEAVY_SHARE)).scalar()
    per_school = leads.groupBy(F.col("_pid").alias("_heavy")).agg(F.count(F.lit(1)).alias("_n"))
    return per_school.where(F.col("_n") > most).select(
        "_heavy", F.ceil(F.col("_n") / most).cast("int").alias("_parts")
    )


def enrollment_lead_fanout(t: CrmTables, season: Season) -> DataFrame:
    """The base rows themselves: each enrollment row of a school paired with each
    of its current-season leads in a known stage, where the region exists.

    The output is as large as the pairing, by definition. The leads of a school
    with many are dealt into parts, each of which meets a copy of the school's
    enrollment rows, so its pairs are made by several tasks.
    """
    geo = t.small(t.geo.select(F.col("id").alias("_gid"), F.col("name").alias("region_name")), "geo")
    enr = t.enrollment.select("partner_id", "region", "number_of_students")
    enr = enr.join(geo, enr["region"] == geo["_gid"]).select(
        "partner_id", "region_name", "number_of_students"
    )
    leads = current_stage_leads(t, season).select(
        F.col("partner_id").alias("_pid"), F.col("id").alias("lead_id"), "stage_id"
    )
    heavy = F.broadcast(_heavy_schools(leads))  # bounded by HEAVY_SHARE
    parts = F.coalesce("_parts", F.lit(1))
    dealt = leads.join(heavy, F.col("_pid") == F.col("_heavy"), "left").select(
        "_pid", "lead_id", "stage_id", F.pmod(F.xxhash64("lead_id"), parts).cast("int").alias("_lead_part")
    )
    copies = enr.join(heavy, F.col("partner_id") == F.col("_heavy"), "left").select(
        "partner_id", "region_name", "number_of_students", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part")
    )
    same = (F.col("partner_id") == F.col("_pid")) & (F.col("_part") == F.col("_lead_part"))
    return copies.join(dealt, same).select(
        "partner_id", "lead_id", "stage_id", "region_name", "number_of_students"
    )
