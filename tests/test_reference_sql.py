"""Every report with reference SQL matches it on the shared data sets.

The reference statements (``temporada/plans/sql``) compute each result in
the plain join / EXISTS / GROUP BY form with DuckDB; the Spark plans are
restructured for scale, so this comparison checks the restructuring.
"""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest

from temporada import jobs
from temporada.plans import sql
from temporada.sources.schemas import TABLE_NAMES

# Reports that write tables or run a stream are compared in their own tests.
SIDE_EFFECTS = {"crm_table_load", "lead_stage_counts_stream"}
NAMES = [n for n in sql.names() if n not in SIDE_EFFECTS]
SETS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for name in SETS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLE_NAMES:
            con.execute(
                f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, name, t)}.parquet'"
            )
        cons[name] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.filterwarnings("ignore::UserWarning")
@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, data_dir, data_set, name):
    folder = os.path.join(data_dir, data_set)
    got = getattr(jobs, name)(spark, folder)
    expected = duck[data_set].execute(sql.load(name)).fetchall()
    assert _bag(got.collect()) == _bag(expected)
