"""Cleanup, duplicates, assignment, retention, enrollment and incremental refresh against plain Python."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from temporada.functions.season import Season
from temporada.plans import assignment, cleanup, duplicates, enrollment, forecast, retention, schools
from temporada.plans.incremental import Changes, refresh_all, refresh_changed, school_status
from tests import golden
from tests.model import Model

S = golden.SEASON


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cleanup_merges_opportunities_and_keeps_the_reports(spark):
    day = datetime(2024, 9, 1)
    leads = [{**r, "create_date": day} for r in golden.ROWS["leads"]]
    leads += [
        {"id": 15, "partner_id": 1, "season": 2025, "stage_id": 4, "create_date": day, "name": "again"},
        {"id": 70, "partner_id": 2, "season": 2025, "create_date": day}, {"id": 71, "partner_id": 2, "season": 2025, "create_date": day},
        {"id": 72, "partner_id": 2, "season": 2025}, {"id": 73, "partner_id": 2, "season": 2025},
        {"id": 80, "partner_id": 99, "season": 2025}, {"id": 81}, {"id": 82, "partner_id": 1},
    ]
    own = golden.ROWS["own_adoptions"] + [{"lead_id": 71, "cali_product_id": 2, "quantity": 3}] * 2 + [{"lead_id": None}, {"lead_id": 82}]
    t = golden.tables(spark, leads=leads, own_adoptions=own)
    found = {r.lead_id: (r.outcome, r.reason, r.kept_lead_id) for r in cleanup.clean_export(t, "clean_test").collect()}
    merged = {13: 12, 15: 12, 71: 70}
    expected = {r["id"]: ("merged", None, merged[r["id"]]) if r["id"] in merged else ("kept", None, r["id"]) for r in leads}
    expected |= {80: ("rejected", "partner", None), 81: ("rejected", "partner", None), 82: ("rejected", "season", None)}
    assert found == expected
    clean = {n: spark.table(f"clean_test.{n}") for n in ("leads", "own_adoptions", "competitor_adoptions")}
    assert {r.id for r in clean["leads"].collect()} == {i for i, r in expected.items() if r[0] == "kept"}
    assert {(r.id, r.reason) for r in spark.table("clean_test.quarantine").collect()} == {(80, "partner"), (81, "partner"), (82, "season")}
    moved = Counter(merged.get(r["lead_id"], r["lead_id"]) for r in own)
    assert Counter(r.lead_id for r in clean["own_adoptions"].collect()) == moved
    report = lambda of: rows(schools.seller_status_transitions(of, Season.of(S)))
    assert report(t.with_frames(**clean)) == report(t)


def looks_like(a: str, b: str) -> int | None:
    """Errors between two cleaned names: 0, 1 or None for more."""
    if a == b:
        return 0
    letters = set(a + b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 1 if b in near else None


def test_duplicate_schools_match_a_comparison_of_all(spark):
    pick = random.Random(1)
    names = ["Liceo Ñuñoa", "LICEO  nunoa ", "Liceo Nuñao", "Escuela 12", "Escuela 21", "Escuela 1", "ab", "ba", "a", "İz", None, " ", "́"]
    partners = [{"id": i, "display_name": pick.choice(names), "state_id": pick.choice([1, 2, None])} for i in pick.sample(range(500), 120)]
    plain = {}
    for p in partners:
        text = unicodedata.normalize("NFD", (p["display_name"] or "").lower())
        plain[p["id"]] = " ".join("".join(c for c in text if unicodedata.category(c) != "Mn").split())
    expected = []
    for p in partners:
        found = [
            (errors, q["id"]) for q in partners
            if q["id"] < p["id"] and p["state_id"] is not None and q["state_id"] == p["state_id"] and plain[p["id"]] and plain[q["id"]]
            and (errors := looks_like(plain[p["id"]], plain[q["id"]])) is not None
        ]
        if found:
            expected.append((p["id"], min(found)[1], min(found)[0]))
    assert len({e for *_, e in expected}) == 2
    assert rows(duplicates.school_duplicates(golden.tables(spark, partners=partners))) == sorted(expected, key=str)


def most_nearby(places: list, room: dict[int, int], sellers: dict) -> int:
    """The greatest number of schools with a nearby seller, one school at a time."""
    holds: dict[int, list[int]] = defaultdict(list)

    def seat(school: int, tried: set[int]) -> bool:
        for s in sellers.get(places[school], ()):
            if s not in tried:
                tried.add(s)
                if len(holds[s]) < room[s]:
                    holds[s].append(school)
                    return True
                for k, other in enumerate(holds[s]):
                    if seat(other, tried):
                        holds[s][k] = school
                        return True
        return False

    return sum(seat(i, set()) for i in range(len(places)))


@pytest.mark.parametrize("seed", range(3))
def test_assignment_is_fair_and_as_near_as_can_be(spark, seed):
    pick = random.Random(seed)
    users = [{"id": i, "active": i % 5 > 0} for i in range(1, 12)] + [{"id": 20, "active": True}]
    partners = [{"id": i, "state_id": pick.choice([1, 1, 1, 2, 3, 4, None]), "user_id": pick.choice([None, None, 77, *range(1, 12)])} for i in range(150)]
    t = golden.tables(spark, users=users, partners=partners)
    found = rows(assignment.seller_assignment(t))
    assert found == rows(assignment.seller_assignment(t.with_frames(partners=t.partners.orderBy(F.desc("id")))))
    known = {u["id"] for u in users}
    left = {p["id"]: p["state_id"] for p in partners if p["user_id"] not in known}
    load = Counter(p["user_id"] for p in partners if p["user_id"] in known and p["user_id"] % 5)
    limit = -(-(len(left) + sum(load.values())) // len(load))
    near = {(p["user_id"], p["state_id"]) for p in partners if p["user_id"] in load and p["state_id"]}
    assert sorted(i for i, *_ in found) == sorted(left)
    assert all(nearby == ((user, left[i]) in near) for i, user, nearby in found)
    total = load + Counter(user for _, user, _ in found)
    assert set(total) == set(load) and all(n <= max(limit, load[u]) for u, n in total.items())
    sellers = {place: sorted(u for u, p in near if p == place) for place in {p for _, p in near}}
    best = most_nearby(list(left.values()), {u: max(0, limit - n) for u, n in load.items()}, sellers)
    assert sum(nearby for *_, nearby in found) == best
    assert {r[1] for r in rows(assignment.seller_assignment(golden.tables(spark, users=[], partners=partners)))} == {None}


def test_bundles_match_a_count_of_all_sets(spark):
    pick = random.Random(3)
    partners = [{"id": i} for i in range(40)]
    leads = [{"id": i, "partner_id": i % 42, "season": S - (i % 7 == 0)} for i in range(90)]
    own = [{"lead_id": pick.randrange(95), "cali_product_id": pick.choice([1, 2, 3, 4, 9, None])} for _ in range(400)]
    t = golden.tables(spark, partners=partners, leads=leads, own_adoptions=own)
    baskets = defaultdict(set)
    for r in own:
        lead = r["lead_id"]
        if lead < 90 and leads[lead]["season"] == S and lead % 42 < 40 and r["cali_product_id"] in (1, 2, 3, 4):
            baskets[lead % 42].add(r["cali_product_id"])
    sets = [c for n in (3, 4) for c in itertools.combinations((1, 2, 3, 4), n)]
    counts = {c: sum(b >= set(c) for b in baskets.values()) for c in sets}
    assert {tuple(r.products): r.schools for r in retention.product_bundles(t, Season.of(S)).collect()} == {c: n for c, n in counts.items() if n >= 5}
    assert retention.product_bundles(golden.tables(spark, own_adoptions=[]), Season.of(S)).count() == 0


def test_survival_matches_a_table_worked_by_hand(spark):
    # spells: school 1 2020-2021 (ended) and 2024-2025 (running), school 2 2025 (running), school 3 2020-2022 (ended), school 4 2023 (ended)
    adopted = [(1, 2020), (1, 2021), (1, 2024), (1, 2025), (2, 2025), (3, 2020), (3, 2021), (3, 2022), (4, 2023), (1, 2027), (99, 2025)]
    leads = [{"id": i, "partner_id": p, "season": s} for i, (p, s) in enumerate(adopted)]
    own = [{"lead_id": i, "cali_product_id": 1} for i in range(len(adopted))]
    out = rows(retention.adoption_survival(golden.tables(spark, leads=leads, own_adoptions=own), Season.of(2025)))
    assert [r[:4] for r in out] == [(1, 5, 1, 1), (2, 3, 1, 1), (3, 1, 1, 0)]
    assert [r[4] for r in out] == pytest.approx([0.8, 0.8 * 2 / 3, 0])
    assert retention.adoption_survival(golden.tables(spark, own_adoptions=[]), Season.of(S)).count() == 0


def test_enrollment_by_lead_and_by_trend(spark):
    pick = random.Random(5)
    keys = ("partner_id", "region", "year", "number_of_students")
    found = [(p, 1, y, 100 * p + 7 * y - 14_000 + pick.choice([0, 0, 3, 900])) for p in range(1, 7) for y in pick.sample(range(2015, 2025), 4 + p % 5)]
    found += [(8, 1, y, 10 * y) for y in range(2015, 2023)] + [(1, 2, 2020, 50), (1, 2, 2020, 50), (None, 1, 2020, 5), (2, 1, None, 5), (2, 1, 2014, None)]
    leads = [{"id": i, "partner_id": p, "season": s} for i, (p, s) in enumerate(itertools.product([1, 2, 8, 50, None], [2013, 2018, 2025, 3019, None]))]
    t = golden.tables(spark, leads=leads, enrollment=[dict(zip(keys, r)) for r in found])
    sizes = defaultdict(dict)
    for p, _, y, n in {r for r in found if None not in r}:
        sizes[p][y] = sizes[p].get(y, 0) + n
    expected = []
    for r in leads:
        p, s = r["partner_id"], r["season"]
        year = max((y for y in sizes.get(p, {}) if s is not None and y <= s), default=None)
        expected.append((r["id"], p, s, year, sizes[p][year] if year else None))
    assert rows(enrollment.lead_enrollment_asof(t)) == sorted(expected, key=str)

    out = {(r.partner_id, r.year): r for r in enrollment.enrollment_outliers(t).collect()}
    assert {p for p, _ in out} == {p for p, years in sizes.items() if len(years) >= 5}
    for p in {p for p, _ in out}:
        years = sizes[p]
        slope = median((years[b] - years[a]) / (b - a) for a in years for b in years if a < b)
        level = median(n - slope * y for y, n in years.items())
        off = {y: abs(n - level - slope * y) for y, n in years.items()}
        for y, n in years.items():
            assert out[p, y].students == n and out[p, y].expected == pytest.approx(level + slope * y)
            assert out[p, y].outlier == (off[y] > 0.01 and off[y] > 4.4478 * median(off.values()))
    assert not any(r.outlier for r in out.values() if r.partner_id == 8) and any(r.outlier for r in out.values())


def test_forecast_learns_from_earlier_seasons_only(spark):
    pick = random.Random(6)
    leads, own = [], []
    for school in range(300):  # schools with odd ids adopt often, the others seldom
        for season in range(2019, 2026):
            if pick.random() < 0.9:
                leads.append({"id": len(leads), "partner_id": school, "season": season})
                if pick.random() < (0.85 if school % 2 else 0.15):
                    own.append({"lead_id": leads[-1]["id"], "cali_product_id": 1})
    t = golden.tables(spark, partners=[{"id": i} for i in range(300)], leads=leads, own_adoptions=own)
    out = forecast.adoption_renewal_forecast(t, 2025).collect()
    visited = {s: {r["partner_id"] for r in leads if r["season"] == s} for s in (2024, 2025)}
    assert {(r.partner_id, r.season) for r in out} == {(p, s + 1) for s, ps in visited.items() for p in ps}
    assert all(0 <= r.probability <= 1 for r in out)
    earlier = t.with_frames(leads=t.leads.where("season < 2025"))
    again = {r.partner_id: r.probability for r in forecast.adoption_renewal_forecast(earlier, 2025).collect() if r.season == 2025}
    assert again == pytest.approx({r.partner_id: r.probability for r in out if r.season == 2025})
    test = forecast.forecast_test(t, 2025).first()
    assert test.error < 0.8 * test.plain_error and test.ranked_right > 0.75
    assert forecast.adoption_renewal_forecast(t, None).count() == 0


def test_an_incremental_refresh_equals_a_full_one(spark):
    model = Model(golden.ROWS)
    before = golden.tables(spark)
    season = Season.of(S)
    refresh_all(before, season, "refresh_test", "status")
    leads = [r for r in golden.ROWS["leads"] if r["id"] not in (51, 41)] + [{"id": 90, "partner_id": 6, "season": 2025}]
    own = [r for r in golden.ROWS["own_adoptions"] if r["lead_id"] != 11] + [{"lead_id": 22, "cali_product_id": 1}]
    partners = [{**p, "user_id": None} if p["id"] == 3 else {**p, "display_name": "Ash"} if p["id"] == 1 else p for p in golden.ROWS["partners"]]
    after = golden.tables(spark, leads=leads, own_adoptions=own, partners=partners)
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} long")
    changes = Changes(ids("partner_id", 5, 4, 6, None), ids("lead_id", 11, 22, 22, None), ids("partner_id", 3, 1))
    full = rows(school_status(after, season))
    first = refresh_changed(after, season, changes, "refresh_test", "status")
    assert rows(first.drop("updated")) == full == rows(spark.table("refresh_test.status"))
    assert {r.partner_id for r in first.collect() if r.updated} == {1, 2, 6}
    assert 5 in model.schools and {r.partner_id for r in first.collect()} == {1, 2, 3, 6}
    second = refresh_changed(after, season, changes, "refresh_test", "status")
    assert rows(second.drop("updated")) == full and not any(r.updated for r in second.collect())
