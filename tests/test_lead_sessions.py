"""Logging sessions from streamed deliveries against a plain loop over the same leads."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from temporada.sources.schemas import SCHEMAS
from temporada.streaming import lead_sessions
from temporada.streaming.lead_sessions import run_lead_sessions

HOUR = timedelta(hours=1)


def made_up_deliveries() -> dict[date, list[tuple]]:
    """(id, user_id, create_date) per delivery, with bursts, ties, gaps of exactly an hour and late leads."""
    draw = random.Random(3)
    out: dict[date, list[tuple]] = {}
    for month in range(1, 9):
        rows = []
        for _ in range(60):
            at = datetime(2024, month, draw.randint(1, 27), draw.randint(0, 3), draw.choice((0, 0, 20, 59)), tzinfo=timezone.utc)
            at -= timedelta(days=draw.choice((0, 0, 0, 30, 100, 150)))
            rows.append((draw.choice((1, 1, 1, 2, None)), draw.choice((at, at, at, None))))
        out[date(2024, month, 1)] = [(month * 100 + i, *r) for i, r in enumerate(rows)]
    return out


def expected(deliveries: dict[date, list[tuple]]) -> tuple[set[tuple], set[int]]:
    newest, late, logged = None, set(), {}
    for day in sorted(deliveries):
        rows = [r for r in deliveries[day] if None not in r]
        for i, user, at in rows:
            if newest and at < newest - timedelta(days=90):
                late.add(i)
            else:
                logged.setdefault(user, []).append(at)
        newest = max([*(at for *_, at in rows), *([newest] if newest else [])], default=None)
    sessions = set()
    for user, times in logged.items():
        run = []
        for at in sorted(times):
            if run and at - run[-1] >= HOUR:
                sessions.add((user, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        sessions.add((user, run[0], run[-1], len(run)))
    return sessions, late


def deliver(spark, source: str, day: date, rows: list[tuple]) -> None:
    leads = [{"id": i, "user_id": user, "create_date": at} for i, user, at in rows]
    spark.createDataFrame(leads, SCHEMAS["leads"]).coalesce(1).write.parquet(f"{source}/delivery={day}")


def found(df) -> set[tuple]:
    rows = df.selectExpr("user_id", "unix_micros(started)", "unix_micros(ended)", "leads").collect()
    utc = lambda micros: datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
    assert len(rows) == len(set(rows))
    return {(r[0], utc(r[1]), utc(r[2]), r[3]) for r in rows}


@pytest.mark.parametrize("per_run", [3, 8])
def test_sessions_do_not_depend_on_how_deliveries_are_read(spark, scratch_dir, per_run):
    deliveries = made_up_deliveries()
    sessions, late = expected(deliveries)
    assert late and max(s[3] for s in sessions) > 2
    days = sorted(deliveries)
    for start in range(0, len(days), per_run):
        for day in days[start : start + per_run]:
            deliver(spark, f"{scratch_dir}/in", day, deliveries[day])
        result = run_lead_sessions(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", "stream_test", "late", 2 if per_run == 3 else None)
    assert found(result) == sessions
    assert {r.id for r in spark.table("stream_test.late").collect()} == late


def test_a_failed_batch_is_taken_in_once(spark, scratch_dir, monkeypatch):
    deliveries = {day: rows for day, rows in made_up_deliveries().items() if day.month < 4}
    real, calls = lead_sessions.add_deliveries, []

    def failing(batch, epoch, base):
        calls.append(epoch)
        if len(calls) == 3:  # the work is done, but Spark doesn't hear of it
            real(batch, epoch, base)
        if len(calls) in (2, 3):
            raise RuntimeError("made up for the test")
        real(batch, epoch, base)

    monkeypatch.setattr(lead_sessions, "add_deliveries", failing)
    run = lambda: run_lead_sessions(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", "stream_test", "late_again")
    for day in sorted(deliveries):
        deliver(spark, f"{scratch_dir}/in", day, deliveries[day])
        try:
            run()
        except StreamingQueryException as error:
            assert "made up for the test" in str(error)
    assert found(run()) == expected(deliveries)[0]
    assert calls == [0, 1, 1, 1, 2]
