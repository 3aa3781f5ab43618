"""Declared schemas of the eleven CRM tables.

Every table is read under exactly these column names and types. A column
that is missing or stored with another type fails the read instead of
being coerced, so a broken export never silently turns into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    # one settings row; the current season lives here
    "company": _schema(("id", LONG), ("name", STR), ("crm_user_authorized_season", INT)),
    "stages": _schema(("id", LONG), ("name", STR), ("sequence", INT)),
    "categories": _schema(("id", LONG), ("name", STR)),
    "products": _schema(("id", LONG), ("name", STR), ("categ_id", LONG), ("list_price", DOUBLE)),
    "users": _schema(("id", LONG), ("login", STR), ("name", STR), ("active", BOOL)),
    # regions, cities and communes in one adjacency list
    "geo": _schema(("id", LONG), ("name", STR), ("parent_id", LONG), ("code", STR)),
    "partners": _schema(
        ("id", LONG),
        ("display_name", STR),
        ("state_id", LONG),
        ("user_id", LONG),
        ("administrative_dependency", STR),
        ("is_company", BOOL),
        ("create_date", TS),
    ),
    "leads": _schema(
        ("id", LONG),
        ("partner_id", LONG),
        ("season", INT),
        ("stage_id", LONG),
        ("user_id", LONG),
        ("name", STR),
        ("create_date", TS),
    ),
    "own_adoptions": _schema(("lead_id", LONG), ("cali_product_id", LONG), ("quantity", INT)),
    "competitor_adoptions": _schema(("lead_id", LONG), ("competitor", STR), ("notes", STR)),
    "enrollment": _schema(
        ("partner_id", LONG), ("region", LONG), ("year", INT), ("number_of_students", INT)
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables whose size does not grow with the business: they are candidates
# for broadcast joins, always behind a row-count check.
REFERENCE_TABLES: tuple[str, ...] = ("company", "stages", "categories", "products", "users", "geo")
