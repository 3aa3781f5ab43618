"""A hand-sized CRM export covering the odd cases of the data model.

All rows are made up for the tests. Schools:

* Alder has three current leads, and a competitor row on another lead than
  its adoption;
* Birch adopted Art only last season, has two enrollment rows, and its
  seller's login (``admin``) yields no name;
* Cedar has no seller, a NULL student count, and adoptions whose product
  has no category or is missing;
* Dogwood is new this season, sits under a city (so two parent links reach
  no region) and in an untracked stage;
* Elm had a lead last season only; Fir only two seasons ago.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temporada.sources.schemas import SCHEMAS
from temporada.sources.tables import CrmTables

SEASON = 2025

ROWS: dict[str, list[dict]] = {
    "company": [{"id": 1, "crm_user_authorized_season": SEASON}],
    "geo": [
        {"id": 1, "name": "North", "parent_id": None},
        {"id": 2, "name": "South", "parent_id": None},
        {"id": 3, "name": "East", "parent_id": None},
        {"id": 10, "name": "N-City", "parent_id": 1},
        {"id": 20, "name": "S-City", "parent_id": 2},
        {"id": 100, "name": "N-Town", "parent_id": 10},
        {"id": 200, "name": "S-Town", "parent_id": 20},
    ],
    "users": [
        {"id": 1, "login": "ana.rojas@example.com"},
        {"id": 2, "login": "admin"},
        {"id": 3, "login": "idle.user@example.com"},
    ],
    "partners": [
        {"id": 1, "display_name": "Alder", "state_id": 100, "user_id": 1, "administrative_dependency": "public"},
        {"id": 2, "display_name": "Birch", "state_id": 100, "user_id": 2, "administrative_dependency": "private"},
        {"id": 3, "display_name": "Cedar", "state_id": 200, "user_id": None, "administrative_dependency": "public"},
        {"id": 4, "display_name": "Dogwood", "state_id": 20, "user_id": 1, "administrative_dependency": None},
        {"id": 5, "display_name": "Elm", "state_id": 200, "user_id": 1, "administrative_dependency": "private"},
        {"id": 6, "display_name": "Fir", "state_id": None, "user_id": 1, "administrative_dependency": "public"},
    ],
    "stages": [{"id": i} for i in (1, 3, 4, 5, 15)],
    "leads": [
        {"id": 11, "partner_id": 1, "season": 2024, "stage_id": 4},
        {"id": 12, "partner_id": 1, "season": 2025, "stage_id": 4},
        {"id": 13, "partner_id": 1, "season": 2025, "stage_id": 4},
        {"id": 14, "partner_id": 1, "season": 2025, "stage_id": 5},
        {"id": 21, "partner_id": 2, "season": 2024, "stage_id": 3},
        {"id": 22, "partner_id": 2, "season": 2025, "stage_id": 3},
        {"id": 31, "partner_id": 3, "season": 2024, "stage_id": 15},
        {"id": 32, "partner_id": 3, "season": 2025, "stage_id": 15},
        {"id": 41, "partner_id": 4, "season": 2025, "stage_id": 1},
        {"id": 51, "partner_id": 5, "season": 2024, "stage_id": 5},
        {"id": 61, "partner_id": 6, "season": 2023, "stage_id": 4},
    ],
    "categories": [{"id": 1, "name": "Math"}, {"id": 2, "name": "Reading"}, {"id": 3, "name": "Art"}],
    "products": [
        {"id": 1, "categ_id": 1},
        {"id": 2, "categ_id": 2},
        {"id": 3, "categ_id": 3},
        {"id": 4, "categ_id": None},
    ],
    "own_adoptions": [
        {"lead_id": 11, "cali_product_id": 1},
        {"lead_id": 12, "cali_product_id": 1},
        {"lead_id": 12, "cali_product_id": 1},
        {"lead_id": 21, "cali_product_id": 3},
        {"lead_id": 32, "cali_product_id": 4},
        {"lead_id": 32, "cali_product_id": None},
        {"lead_id": 41, "cali_product_id": 2},
        {"lead_id": 51, "cali_product_id": 1},
        {"lead_id": 61, "cali_product_id": 1},
    ],
    "competitor_adoptions": [{"lead_id": i} for i in (13, 22, 22, 32, None)],
    "enrollment": [
        {"partner_id": 1, "region": 1, "number_of_students": 100},
        {"partner_id": 2, "region": 1, "number_of_students": 40},
        {"partner_id": 2, "region": 1, "number_of_students": 60},
        {"partner_id": 3, "region": 2, "number_of_students": None},
        {"partner_id": 4, "region": 3, "number_of_students": 70},
        {"partner_id": 5, "region": 2, "number_of_students": 30},
    ],
}


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``rows`` under the declared schema; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **overrides: list[dict]) -> CrmTables:
    """The golden export, with some tables' rows replaced."""
    rows = {**ROWS, **overrides}
    return CrmTables(spark, {n: frame(spark, n, r) for n, r in rows.items()})
