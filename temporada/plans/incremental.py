"""Keeping the dashboard's school status report up to date from what changed.

The report has one row for each school, which depends on that school, its
leads and their adoption rows only. So a refresh finds the schools that
changes touch, works out their rows anew and leaves all others as they are in
the table of the last refresh. Applying the same changes again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.functions.season import Season
from temporada.plans.schools import seller_status_transitions
from temporada.sources.catalog import replace_table
from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables

#: Ids that are sent to all tasks, at most (8 MB).
SENT = 1_000_000


@dataclass(frozen=True)
class Changes:
    """What was inserted, changed or deleted since the last refresh.

    ``leads`` (partner_id) has the schools of such leads, before and after the
    change, ``evidence`` (lead_id) the leads of such adoption rows of both
    kinds, and ``schools`` (partner_id) such schools. Repeated and missing ids
    are fine. After a change of the season, of places, accounts, products or
    categories, refresh the whole report instead.
    """

    leads: DataFrame
    evidence: DataFrame
    schools: DataFrame


def school_status(t: CrmTables, season: Season) -> DataFrame:
    """The report: every school with a lead in the current or previous season, lapsed ones with their identity."""
    return seller_status_transitions(t, season, keep_lapsed_identity=True, ordered=False)


def refresh_all(t: CrmTables, season: Season, database: str, table: str) -> str:
    """Write the whole report, from which later refreshes start."""
    return replace_table(checkpointed(school_status(t, season)), database, table)


def _among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is among the distinct ``ids``; few ids are sent to the rows."""
    name = ids.columns[0]
    return rows.join(F.broadcast(ids) if ids.count() <= SENT else ids, rows[column] == ids[name], "left_semi")


def refresh_changed(t: CrmTables, season: Season, changes: Changes, database: str, table: str) -> DataFrame:
    """Bring the report in ``database.table`` up to date with the export ``t``, and return it.

    The column ``updated`` tells which rows are new or differ from the last
    refresh. Schools without a lead in either season leave the report.
    """
    last = t.spark.table(f"`{database}`.`{table}`")
    leads = checkpointed(changes.evidence.select("lead_id").where(F.col("lead_id").isNotNull()).distinct())
    ids = [changes.leads.select("partner_id"), changes.schools.select("partner_id"), _among(t.leads, "id", leads).select("partner_id")]
    touched = checkpointed(reduce(DataFrame.unionAll, ids).where(F.col("partner_id").isNotNull()).distinct())

    own = checkpointed(_among(t.leads, "partner_id", touched.select(F.col("partner_id").alias("school"))))
    own_ids = checkpointed(own.select(F.col("id").alias("lead")))
    part = t.with_frames(
        leads=own,
        partners=_among(t.partners, "id", touched),
        own_adoptions=_among(t.own_adoptions, "lead_id", own_ids),
        competitor_adoptions=_among(t.competitor_adoptions, "lead_id", own_ids),
    )
    anew = school_status(part, season)
    before = last.select(*[F.col(c).alias(f"_{c}") for c in last.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in last.columns])
    anew = anew.join(before, F.col("partner_id") == F.col("_partner_id"), "left").withColumn("updated", ~same).select(*last.columns, "updated")
    kept = last.join(F.broadcast(touched) if touched.count() <= SENT else touched, "partner_id", "left_anti")
    report = checkpointed(kept.select(*last.columns, F.lit(False).alias("updated")).unionByName(anew))
    replace_table(report.drop("updated"), database, table)
    return report
