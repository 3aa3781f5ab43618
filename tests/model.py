"""Expected rows of the school and category reports, worked out row by row in plain Python.

The model reads an export as lists of dicts (see ``golden.ROWS``) and follows
the definitions of the reports, not their plans. It is only meant for small
exports.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from temporada.functions.status import CATEGORY_LABELS, SELLER_LABELS

#: The sales stages that the funnel shows, in the order of its columns.
TRACKED = (4, 5, 3, 15)


class Model:
    """One export and its reports."""

    def __init__(self, rows: dict[str, list[dict]]) -> None:
        self.rows = rows
        self.season = rows["company"][0]["crm_user_authorized_season"]
        self.geo = {g["id"]: g for g in rows["geo"]}
        self.schools = {p["id"]: p for p in rows["partners"]}
        self.informed = {r["lead_id"] for r in rows["competitor_adoptions"]}
        names = {c["id"]: c["name"] for c in rows["categories"]}
        category_of = {p["id"]: p["categ_id"] for p in rows["products"] if p["categ_id"] in names}
        self.adopted: dict[int, list[str | None]] = {}
        for r in rows["own_adoptions"]:
            if r["cali_product_id"] in category_of:
                self.adopted.setdefault(r["lead_id"], []).append(names[category_of[r["cali_product_id"]]])

    def region(self, school: dict) -> str | None:
        place = self.geo.get(school["state_id"])
        for _ in range(2):
            place = self.geo.get(place["parent_id"]) if place else None
        return place["name"] if place else None

    def seller(self, school: dict) -> str:
        return self.readable(next((u["login"] for u in self.rows["users"] if u["id"] == school["user_id"]), None))

    @staticmethod
    def readable(login: str | None) -> str:
        login = login or ""
        dot, at = login.find("."), login.find("@")
        return f"{login[:dot]} {login[dot + 1 : at]}" if 0 <= dot < at else "(no asignado)"

    def leads(self, school: int, season: int) -> list[int]:
        return [x["id"] for x in self.rows["leads"] if (x["partner_id"], x["season"]) == (school, season)]

    def flags(self, school: int, season: int, category: str | None = None, named: bool = False) -> tuple[int, int] | None:
        """(adopted, informed) of a school in a season, or None without a lead; ``named`` asks for one category."""
        leads = self.leads(school, season)
        if not leads:
            return None
        found = [n for x in leads for n in self.adopted.get(x, []) if n is not None]
        adopted = int(category in found if named else bool(found))
        return adopted, int(bool(adopted or self.informed.intersection(leads)))

    @staticmethod
    def status(flags: tuple[int, int] | None) -> int | None:
        return flags and {(1, 1): 1, (0, 1): 2, (0, 0): 3}[flags]

    def partner_season_snapshot(self) -> list[tuple]:
        return [
            (p["display_name"], self.region(p), i, p["administrative_dependency"], season, self.seller(p), *flags)
            for i, p in self.schools.items()
            for season in (self.season, self.season - 1)
            if (flags := self.flags(i, season))
        ]

    def seller_status_transitions(self) -> list[tuple]:
        out = []
        for i, p in self.schools.items():
            now, before = (self.status(self.flags(i, s)) for s in (self.season, self.season - 1))
            who = (p["display_name"], self.region(p), self.seller(p), i, p["administrative_dependency"])
            if now or before:
                out.append((*(who if now else [None] * 5), now, before, SELLER_LABELS[before, now]))
        return out

    def category_status_transitions(self) -> list[tuple]:
        current = {x["id"] for x in self.rows["leads"] if x["season"] == self.season}
        active = {n for x in current for n in self.adopted.get(x, [])}
        out = []
        for i, p in self.schools.items():
            for category in active:
                now, before = (self.status(self.flags(i, s, category, True)) for s in (self.season, self.season - 1))
                # a category without a name matches nothing, so its two seasons stand in rows of their own
                pairs = [(now, None), (None, before)] if category is None else [(now, before)]
                for a, b in pairs:
                    who = (p["display_name"], self.region(p), category, i) if a else [None] * 4
                    if a or b:
                        out.append((*who, a, b, CATEGORY_LABELS[b, a]))
        return out

    def adoption_transition_history(self) -> list[tuple]:
        seasons = {x["season"] for x in self.rows["leads"] if x["partner_id"] in self.schools and x["season"] is not None}
        out = []
        for season in seasons:
            for i in self.schools:
                now, before = (self.status(self.flags(i, s)) for s in (season, season - 1))
                if now or before:
                    out.append((season, i, now, before, SELLER_LABELS[before, now]))
        return out

    def seller_name(self) -> list[tuple]:
        return [(u["id"], u["login"], self.readable(u["login"])) for u in self.rows["users"]]

    def _funnel(self) -> dict[str, list[tuple]]:
        """Per region name, (stage, students, school) of every enrollment row with every current lead of its school."""
        stages = {x["id"] for x in self.rows["stages"]}
        found = defaultdict(list)
        for e in self.rows["enrollment"]:
            for x in self.rows["leads"]:
                if (x["partner_id"], x["season"]) == (e["partner_id"], self.season) and x["stage_id"] in stages and e["region"] in self.geo:
                    found[self.geo[e["region"]]["name"]].append((x["stage_id"], e["number_of_students"], e["partner_id"]))
        return found

    @staticmethod
    def _students(rows: list[tuple], *stages: int) -> int | None:
        known = [n for stage, n, _ in rows if stage in stages and n is not None]
        return sum(known) if known else None

    @staticmethod
    def _schools(rows: list[tuple], *stages: int) -> int:
        return len({school for stage, _, school in rows if stage in stages})

    def stage_sum_pivot(self) -> list[tuple]:
        return [(region, *[self._students(rows, s) for s in TRACKED]) for region, rows in self._funnel().items()]

    def stage_distinct_pivot(self) -> list[tuple]:
        return [(region, *[self._schools(rows, s) for s in TRACKED]) for region, rows in self._funnel().items()]

    def stage_totals(self) -> list[tuple]:
        return [(region, self._students(rows, *TRACKED), self._schools(rows, *TRACKED)) for region, rows in self._funnel().items()]

    def region_stage_funnel(self) -> list[tuple]:
        kinds = (("Matrículas", self._students), ("Colegios", self._schools))
        return [(kind, region, *[cell(rows, s) for s in TRACKED], cell(rows, *TRACKED)) for region, rows in self._funnel().items() for kind, cell in kinds]

    def school_season_status(self) -> list[tuple]:
        both = ((i, s, self.flags(i, s)) for i in self.schools for s in (self.season, self.season - 1))
        return [(i, s, *flags, self.status(flags)) for i, s, flags in both if flags]

    def flag_rollup(self) -> list[tuple]:
        seasons = {x["season"] for x in self.rows["leads"]}
        return [(i, s, len(self.leads(i, s)), *flags) for i in self.schools for s in seasons if (flags := self.flags(i, s))]

    def compare_seasons(self) -> list[tuple]:
        pairs = ((i, *[self.status(self.flags(i, s)) for s in (self.season, self.season - 1)]) for i in self.schools)
        return [(i if now else None, i if before else None, now, before) for i, now, before in pairs if now or before]

    def compare_seasons_by_category(self) -> list[tuple]:
        current = {x["id"] for x in self.rows["leads"] if x["season"] == self.season}
        out = []
        for category in {n for x in current for n in self.adopted.get(x, [])}:
            for i in self.schools:
                now, before = (self.status(self.flags(i, s, category, True)) for s in (self.season, self.season - 1))
                for a, b in [(now, None), (None, before)] if category is None else [(now, before)]:
                    if a or b:
                        out.append((*((i, category) if a else (None, None)), *((i, category) if b else (None, None)), a, b))
        return out

    def category_transition_counts(self) -> list[tuple]:
        rows = Counter((r[1] if r[0] else r[3], r[5], r[4]) for r in self.compare_seasons_by_category())
        return [(category, before, now, CATEGORY_LABELS[before, now], n) for (category, before, now), n in rows.items()]

    def transition_label_counts(self) -> list[tuple]:
        return [(*key, n) for key, n in Counter((r[6], r[5], r[7]) for r in self.seller_status_transitions()).items()]

    def seller_transition_counts(self) -> list[tuple]:
        return [(*key, n) for key, n in Counter((r[2], r[7]) for r in self.seller_status_transitions() if r[3]).items()]

    def _summary(self, column: int) -> list[tuple]:
        found = defaultdict(list)
        for r in self.seller_status_transitions():
            if r[5]:
                found[r[column]].append(r[5])
        return [(key, len(states), *[states.count(k) for k in (1, 2, 3)]) for key, states in found.items()]

    def seller_status_summary(self) -> list[tuple]:
        return self._summary(2)

    def region_status_summary(self) -> list[tuple]:
        return self._summary(1)

    def competitor_presence_by_region(self) -> list[tuple]:
        found = defaultdict(list)
        for i, season, adopted, *_ in self.school_season_status():
            seen = bool(self.informed.intersection(self.leads(i, season)))
            found[self.region(self.schools[i]), season].append((seen, adopted))
        return [(*key, len(rows), sum(c for c, _ in rows), sum(a for _, a in rows)) for key, rows in found.items()]
