"""Category filters: the dashboard's IN and LIKE filters on category names.

Filters come as a list of ``{"op": ..., "val": ...}`` dictionaries, the form a
dashboard passes them in. ``IN`` keeps names equal to one of the values,
``LIKE`` keeps names matching a case-sensitive SQL pattern; several filters
are ANDed. Any other operator is ignored with a warning. Names are compared
exactly: case, blanks and Unicode normal form all matter, and a NULL name
never passes a filter. Every filter becomes a plain Spark predicate, so it is
evaluated inside generated code and can be pushed into scans.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Filter = Mapping[str, object]
#: Warnings point at the first caller outside this folder.
PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


class IgnoredFilterWarning(UserWarning):
    """A category filter with an operator other than IN or LIKE was skipped."""


def filter_in(col: Column, values: Iterable[str]) -> Column:
    """``col`` equals one of ``values`` exactly; an empty list matches nothing."""
    values = list(values)
    if not values:
        return F.lit(False)
    return col.isin(values)


def like_pattern(pattern: str) -> str:
    """Normalise a LIKE pattern for Spark.

    A backslash makes the next character literal. Spark rejects a backslash
    before an ordinary character, so such pairs are reduced to the
    character itself; ``\\%``, ``\\_`` and ``\\\\`` keep their escape.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        if ch == "\\":
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def filter_like(col: Column, pattern: str) -> Column:
    """``col`` matches the case-sensitive LIKE ``pattern`` as a whole."""
    return col.like(like_pattern(pattern))


def category_predicate(col: Column, filters: Sequence[Filter] | None) -> Column:
    """AND of every IN and LIKE filter on ``col``; true when there is none.

    Filters with other operators are ignored, each with a warning.
    """
    predicate: Column = F.lit(True)
    for flt in filters or ():
        op = str(flt.get("op", "")).upper()
        val = flt.get("val")
        if op == "IN":
            values = [val] if isinstance(val, str) else list(val or [])
            predicate = predicate & filter_in(col, values)
        elif op == "LIKE":
            predicate = predicate & filter_like(col, str(val))
        else:
            warnings.warn(
                f"category filter {flt.get('op')!r} {val!r} is not supported and was ignored",
                IgnoredFilterWarning,
                skip_file_prefixes=(PACKAGE,),
            )
    return predicate
