"""Season planning reports against rows worked out in plain Python from a small export."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from temporada.functions.season import Season
from temporada.plans import trends
from tests import golden
from tests.model import Model

S = golden.SEASON


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_competitors_are_counted_by_school(spark):
    # made-up competitor names
    names = [(13, " Rival  S.A."), (13, "rival"), (22, "RIVAL"), (22, None), (41, " "), (51, "s.a."), (None, "x"), (999, "x")]
    t = golden.tables(spark, competitor_adoptions=[{"lead_id": i, "competitor": c} for i, c in names])
    assert rows(trends.competitor_displacement(t)) == sorted(
        [(2025, "rival", 2, 1, 1), (2025, None, 2, 1, 1), (2024, "s.a.", 1, 1, 0)], key=str
    )


def test_students_count_once(spark):
    found = [(1, 1, S, 100), (1, 1, S, 100), (2, 1, S, 40), (2, 1, S - 1, 60), (3, 2, S, None), (9, 1, S, 5), (1, 77, S, 5), (1, 1, None, 5), (4, 3, S, 0)]
    keys = ("partner_id", "region", "year", "number_of_students")
    t = golden.tables(spark, enrollment=[dict(zip(keys, r)) for r in found])
    assert rows(trends.student_reach_by_region(t)) == sorted(
        [
            ("North", S, 2, 140, 1, 100, 100 / 140),
            ("North", S - 1, 1, 60, 1, 60, 1.0),
            ("South", S, 1, None, 0, None, None),
            ("East", S, 1, 0, 1, 0, None),
        ],
        key=str,
    )


def test_pace_never_falls_and_ends_at_july(spark):
    dates = {11: (2023, 5, 1), 12: (2024, 8, 1), 13: (2024, 8, 31), 14: (2025, 7, 31), 21: (2024, 1, 1), 22: (2025, 8, 1), 32: None}
    leads = [{**r, "create_date": datetime(*dates[r["id"]]) if dates.get(r["id"]) else None} for r in golden.ROWS["leads"]]
    out = rows(trends.season_pace_by_region(golden.tables(spark, leads=leads), Season.of(S)))
    north = {r[1]: r[2:] for r in out if r[0] == "North"}
    assert north == {m: (3 if m == 12 else 2, 1, 2 if m >= 6 else 1, 2 if m >= 6 else 1) for m in range(1, 13)}
    assert [r[2:] for r in out if r[0] == "South"] == [(0, 0, 0, 0)] * 12


def test_cross_selling_matches_plain_python(spark):
    adopted = [(12, 1), (12, 2), (22, 1), (32, 2), (32, 3), (32, 4), (41, 1), (41, 3), (41, 3), (11, 3)]
    own = [{"lead_id": i, "cali_product_id": p} for i, p in adopted]
    model = Model({**golden.ROWS, "own_adoptions": own})
    has = {i: {n for x in model.leads(i, S) for n in model.adopted.get(x, [])} for i in model.schools}
    expected = []
    for school, own_names in has.items():
        best = defaultdict(list)
        for a in own_names:
            others = [h for h in has.values() if a in h]
            for c in {c for h in others for c in h} - own_names:
                best[c].append((-sum(c in h for h in others) / len(others), a))
        ranked = sorted((min(v), c) for c, v in best.items())
        ranked.sort(key=lambda r: (r[0][0], r[1]))
        expected += [(school, c, -score, a, k) for k, ((score, a), c) in enumerate(ranked, 1)]
    assert expected
    assert rows(trends.category_cross_sell(golden.tables(spark, own_adoptions=own), Season.of(S))) == sorted(expected, key=str)


def test_value_at_each_level(spark):
    prices = [(1, 1, 10.0), (2, 1, None), (3, 2, -2.5), (4, 77, 4.0)]
    products = [{"id": i, "categ_id": c, "list_price": p} for i, c, p in prices]
    sold = [(12, 1, 2), (12, 1, 2), (13, 1, 3), (12, 3, 4), (22, 2, 5), (22, 4, None), (32, 4, 1), (11, 3, 1), (41, 1, 1), (41, 99, 1), (None, 1, 1), (999, 1, 1)]
    own = [dict(zip(("lead_id", "cali_product_id", "quantity"), r)) for r in sold]
    t = golden.tables(spark, products=products, own_adoptions=own)
    model = Model({**golden.ROWS, "own_adoptions": []})
    leads = {x["id"]: x for x in golden.ROWS["leads"]}
    names = {c["id"]: c["name"] for c in golden.ROWS["categories"]}
    price = {i: (names.get(c), p) for i, c, p in prices}
    groups = defaultdict(list)
    for lead, product, quantity in set(sold):
        if lead in leads and product in price:
            school, season = leads[lead]["partner_id"], leads[lead]["season"]
            region, (category, each) = model.region(model.schools[school]), price[product]
            value = None if None in (quantity, each) else quantity * each
            for level, key in {"region_category": (region, category), "region": (region, None), "category": (None, category), "season": (None, None)}.items():
                groups[level, season, *key].append((school, quantity, value))
    total = lambda found: sum(known) if (known := [x for x in found if x is not None]) else None
    expected = [(*key, len({s for s, *_ in g}), total(q for _, q, _ in g), total(v for *_, v in g)) for key, g in groups.items()]
    assert rows(trends.adoption_value_summary(t)) == sorted(expected, key=str)
