"""Reading the CRM tables under their declared schemas.

``CrmTables`` bundles the eleven tables of one export. It reads Parquet
folders or catalog tables on first use, checks every declared column's
presence and type, and projects to the declared columns, so later column
pruning reaches the scan.

It also decides which reference tables may be broadcast. Broadcasting is
only safe for a side of proven small size, so the bundle measures the
reference tables a plan wants to broadcast (rows and bytes, once) and hands
out a broadcast hint only within its bounds. A larger table joins by shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from temporada.functions.season import AmbiguousSeason, Season
from temporada.sources.schemas import REFERENCE_TABLES, SCHEMAS, TABLE_NAMES

DEFAULT_BROADCAST_ROWS = 2_000_000
#: Bytes of a reference table (8 for each value, and its texts) up to which it may be broadcast.
BROADCAST_BYTES = 64 << 20


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` holds every declared column of ``name``."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def typed(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and keep the declared columns."""
    check_schema(df.schema, name)
    return df.select(*[F.col(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table (file or folder, partitioned or not) under its declared schema."""
    return typed(spark.read.parquet(path), name)


class CrmTables:
    """The eleven CRM tables of one export, typed, with checked broadcast hints."""

    def __init__(
        self,
        spark: SparkSession,
        frames: dict[str, DataFrame | Callable[[], DataFrame]],
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ) -> None:
        """``frames`` maps every table name to a DataFrame or a function making one."""
        missing = [n for n in TABLE_NAMES if n not in frames]
        if missing:
            raise ValueError(f"missing tables: {', '.join(missing)}")
        self.spark = spark
        self._sources = dict(frames)
        self._typed: dict[str, DataFrame] = {}
        self.broadcast_rows = broadcast_rows
        self._sizes: dict[str, tuple[int, int]] = {}
        self._seasons: list | None = None

    def table(self, name: str) -> DataFrame:
        """The typed table ``name``, read and checked on first use."""
        if name not in self._typed:
            source = self._sources[name]
            df = source() if callable(source) else source
            declared = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
            if [(f.name, f.dataType) for f in df.schema.fields] != declared:
                df = typed(df, name)
            self._typed[name] = df
        return self._typed[name]

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        suffix: str = ".parquet",
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ) -> CrmTables:
        """Read ``<folder>/<table><suffix>`` for every table.

        All tables are opened at the same time, since Spark starts a job to find
        the schema of each. What is wrong with a table fails when it is first used.
        """
        base = folder.rstrip("/")
        opening = ThreadPoolExecutor(len(TABLE_NAMES), thread_name_prefix="open-table")
        frames = {n: opening.submit(spark.read.parquet, f"{base}/{n}{suffix}").result for n in TABLE_NAMES}
        opening.shutdown(wait=False)
        return cls(spark, frames, broadcast_rows)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    ) -> CrmTables:
        """Read the typed tables written by ``load_crm_tables`` into ``database``."""
        frames = {n: _catalog_reader(spark, f"{database}.{n}") for n in TABLE_NAMES}
        return cls(spark, frames, broadcast_rows)

    def with_frames(self, **frames: DataFrame) -> CrmTables:
        """A copy of the bundle with some tables replaced (used to build variants)."""
        merged = dict(self._sources)
        merged.update(frames)
        return CrmTables(self.spark, merged, self.broadcast_rows)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def _measure(self, names: tuple[str, ...]) -> None:
        """Rows and bytes of the named reference tables that are not known yet, in one small job."""
        new = [n for n in names if n not in self._sizes]
        parts = []
        for n in new:
            df = self.table(n)
            texts = [F.octet_length(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
            width = reduce(lambda x, y: x + y, [F.coalesce(c, F.lit(0)) for c in texts], F.lit(8 * len(df.columns)))
            parts.append(df.agg(F.lit(n).alias("t"), F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes")))
        if parts:
            for row in reduce(DataFrame.unionAll, parts).collect():
                self._sizes[row["t"]] = (int(row["n"]), int(row["bytes"] or 0))

    def reference_rows(self, *names: str) -> dict[str, int]:
        """Row counts of the named reference tables (computed once per bundle)."""
        self._measure(names)
        return {n: self._sizes[n][0] for n in names}

    def season_value(self) -> int | None:
        """The current season from ``company``: ``None`` without a usable row.

        Raises ``AmbiguousSeason`` when the table holds two or more rows.
        """
        if self._seasons is None:  # two rows already make the season ambiguous
            season = F.round(F.col("crm_user_authorized_season")).cast("bigint")
            self._seasons = [r.n for r in self.table("company").select(season.alias("n")).limit(2).collect()]
        if len(self._seasons) > 1:
            raise AmbiguousSeason("company holds more than one settings row")
        if not self._seasons or self._seasons[0] is None:
            return None
        return int(self._seasons[0])

    def season(self) -> Season:
        """The current season as literal columns."""
        return Season.of(self.season_value())

    def is_small(self, *names: str) -> bool:
        """True when every named reference table is within ``broadcast_rows`` and BROADCAST_BYTES."""
        unknown = [n for n in names if n not in REFERENCE_TABLES]
        if unknown:
            raise ValueError(f"not reference tables: {', '.join(unknown)}")
        rows = self.reference_rows(*names)
        return all(rows[n] <= self.broadcast_rows and self._sizes[n][1] <= BROADCAST_BYTES for n in names)

    def small(self, df: DataFrame, *bounded_by: str) -> DataFrame:
        """Broadcast ``df`` if its size is bounded by small reference tables.

        ``bounded_by`` names the reference tables whose row count bounds the
        rows of ``df`` (for instance a left join of products to categories on
        the unique category id holds at most as many rows as ``products``).
        Over the bound the frame is returned unchanged and joins by shuffle.
        """
        return F.broadcast(df) if self.is_small(*bounded_by) else df


def _catalog_reader(spark: SparkSession, name: str) -> Callable[[], DataFrame]:
    return lambda: spark.table(name)
