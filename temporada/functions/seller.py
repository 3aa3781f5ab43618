"""Seller names derived from account logins.

A login ``first.last@host`` reads as ``first last``: the text before the
first dot, a space, then the text strictly between that dot and the first
``@``. Nothing is trimmed or case-folded. A login that is NULL, empty, lacks
a dot or an ``@``, or has its first ``@`` before its first dot yields the
placeholder. Positions count characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown on the dashboard for a school without a usable seller login.
UNASSIGNED = "(no asignado)"


def login_is_usable(login: Column) -> Column:
    """Not NULL, not empty, and contains both a dot and an at sign (never NULL)."""
    return F.coalesce(
        (login != F.lit("")) & (F.instr(login, ".") > 0) & (F.instr(login, "@") > 0),
        F.lit(False),
    )


def seller_name(login: Column, placeholder: str = UNASSIGNED) -> Column:
    """Readable seller name of ``login``, or ``placeholder``."""
    dot = F.instr(login, ".")
    at = F.instr(login, "@")
    first = login.substr(F.lit(1), dot - F.lit(1))
    last = login.substr(dot + F.lit(1), at - dot - F.lit(1))
    readable = login_is_usable(login) & (at > dot)
    return F.when(readable, F.concat(first, F.lit(" "), last)).otherwise(F.lit(placeholder))
