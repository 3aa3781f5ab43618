"""Typed access to the CRM tables."""

from temporada.sources.schemas import SCHEMAS, TABLE_NAMES
from temporada.sources.tables import CrmTables, SchemaMismatch, check_schema, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "CrmTables", "SchemaMismatch", "check_schema", "read_table"]
