"""Adoption status of a school and the label of its change between seasons.

Status: 1 adopted (the school adopted an own product and has information),
2 not adopted (information only, e.g. a competitor's product), 3 no
information. A NULL status means the school had no lead that season.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADOPTED, NOT_ADOPTED, NO_INFO = 1, 2, 3

# Dashboard labels for a change of status, keyed by (previous, current);
# None stands for "no lead that season". The seller and category reports
# differ only on the change 3 -> 2, see CATEGORY_LABELS.
SELLER_LABELS: dict[tuple[int | None, int | None], str] = {
    (1, 1): "Se mantiene adoptado",
    (1, 2): "De adoptado a no adoptado",
    (1, 3): "De adoptado a sin info",
    (1, None): "De adoptado a sin info",
    (2, 1): "De no adoptado a adoptado",
    (2, 2): "Se mantiene no adoptado",
    (2, 3): "De no adoptado a sin info",
    (2, None): "De no adoptado a sin info",
    (3, 1): "De no adoptado a adoptado",
    (3, 2): "De sin info a no adoptado",
    (3, 3): "Se mantiene sin info",
    (3, None): "Se mantiene sin info",
    (None, 1): "De no adoptado a adoptado",
    (None, 2): "Se mantiene no adoptado",
    (None, 3): "Se mantiene sin info",
    (None, None): "Se mantiene sin info y NULL",
}
CATEGORY_LABELS = {**SELLER_LABELS, (3, 2): "De sin info a con info"}

# Label of any pair outside the table above.
OTHER_CASES = "Otros casos"

VARIANTS = {"seller": SELLER_LABELS, "category": CATEGORY_LABELS}


def adoption_status(tiene_info: Column, tiene_adoption: Column) -> Column:
    """1 when both flags are set, 2 when only ``tiene_info`` is, else 3."""
    info = F.coalesce(tiene_info.cast("int"), F.lit(0)) > 0
    adopt = F.coalesce(tiene_adoption.cast("int"), F.lit(0)) > 0
    return (
        F.when(info & adopt, F.lit(ADOPTED))
        .when(info, F.lit(NOT_ADOPTED))
        .otherwise(F.lit(NO_INFO))
    )


def _pair_key(prev: Column, current: Column) -> Column:
    def part(c: Column) -> Column:
        return F.coalesce(c.cast("int").cast("string"), F.lit("-"))

    return F.concat_ws(":", part(prev), part(current))


def _label_map(labels: dict[tuple[int | None, int | None], str]) -> Column:
    def key(p: int | None, c: int | None) -> str:
        return f"{'-' if p is None else p}:{'-' if c is None else c}"

    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    entries = ", ".join(f"{quoted(key(p, c))}, {quoted(t)}" for (p, c), t in labels.items())
    return F.expr(f"map({entries})")


def transition_label(prev: Column, current: Column, variant: str = "seller") -> Column:
    """Label of the change ``prev`` -> ``current``; either side may be NULL.

    One lookup in a literal map keyed by the pair (NULL written as ``-``);
    pairs outside the table get ``OTHER_CASES``.
    """
    found = F.try_element_at(_label_map(VARIANTS[variant]), _pair_key(prev, current))
    return F.coalesce(found, F.lit(OTHER_CASES))
