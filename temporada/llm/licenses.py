"""Finding licence notices in texts by comparing their passages with templates.

Texts are normalised to lower-case words. A passage is compared with a template
by the Dice coefficient of their sets of word pairs. Line ends don't matter, so
notices are found inside longer lines, in wrapped text and in comment blocks.

For a coefficient of ``t`` a passage needs ``t / (2 - t)`` of the template's
word pairs. So it has at least one of any choice of pairs that is larger than
the rest: texts without the most telling ones are not compared. Everything is
built from Spark SQL functions.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.llm.shared import pick

#: How the GNU licences are applied to a file: to a program or library, which licence, and its version.
GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Notices and first clauses of common public licences.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", GNU_HEADER.format("program", "General", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General", "3")),
    ("LGPL-2.0", GNU_HEADER.format("library", "Library General", "2")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General", "3")),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)
#: Words too common to tell a notice from other texts.
PLAIN = frozenset("a an and any as at be by for from in is it may not of on or that the this to under with you".split())
NOT_WORDS = r"[^\p{L}\p{N}]+"


def pairs_of(text: str) -> set[str]:
    """The word pairs of a template, normalised as texts are."""
    found = re.findall(r"[^\W_]+", text.lower())
    return {f"{a} {b}" for a, b in zip(found, found[1:])}


class Notice(NamedTuple):
    """A template, with what a passage needs to resemble it."""

    licence: str
    pairs: list[str]
    #: Every passage that is similar enough has one of these pairs, ...
    telling: list[str]
    #: ... at least so many pairs of the template, and is at most so many pairs long.
    shared: int
    longest: int
    #: A passage needs all numbers of the template, as licences can differ only in their version.
    numbers: list[str]


def _weight(word: str) -> int:
    return 0 if word in PLAIN or word.isdigit() else len(word)


def notice(licence: str, text: str, least: float) -> Notice:
    """What a passage needs for a Dice coefficient of ``least`` with a template."""
    pairs = sorted(pairs_of(text), key=lambda p: (-max(map(_weight, p.split())), p))
    shared = max(1, math.ceil(len(pairs) * least / (2 - least) - 1e-9))
    longest = math.floor(len(pairs) * (2 - least) / least + 1e-9)
    numbers = sorted({w for p in pairs for w in p.split() if w.isdigit()})
    return Notice(licence, pairs, pairs[: len(pairs) - shared + 1], shared, longest, numbers)


def _array(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _similar(notice: Column, pairs: Column, least: float) -> Column:
    """The passages that resemble ``notice``: for each pair they can start with, the most similar one.

    A passage is best cut where it has a pair of the template, so only those places count as start and end.
    """
    places = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.array_contains(notice["pairs"], F.get(pairs, i)))

    def passage(start: Column, end: Column) -> Column:
        found = F.array_distinct(F.slice(pairs, start + 1, end - start + 1))
        numbered = lambda p: F.forall(notice["numbers"], lambda n: F.array_contains(F.split(F.array_join(p, " "), " "), n))
        dice = lambda p: 2.0 * F.size(F.array_intersect(notice["pairs"], p)) / (F.size(notice["pairs"]) + F.size(p))
        rated = lambda p: F.struct(dice(p).alias("similarity"), notice["licence"].alias("licence"), (-start).alias("back"), start.alias("start"), end.alias("end"))
        return F.transform(F.array(found), lambda p: F.when(numbered(p), rated(p)))[0]

    def best(at: Column) -> Column:
        near = lambda i, j: F.get(at, j) - F.get(at, i) < notice["longest"]
        nearest_end = lambda i: i + notice["shared"] - 1
        starts = F.filter(F.sequence(F.lit(0), F.size(at) - 1), lambda i: near(i, nearest_end(i)))
        ends = lambda i: F.filter(F.sequence(nearest_end(i), F.least(i + notice["longest"], F.size(at)) - 1), lambda j: near(i, j))
        return F.transform(starts, lambda i: F.array_max(F.transform(ends(i), lambda j: passage(F.get(at, i), F.get(at, j)))))

    return F.filter(F.flatten(F.transform(F.array(places), best)), lambda p: p["similarity"] >= least)


def _apart(found: Column) -> Column:
    """Of passages that overlap, only the most similar one (of equals, the last by name, then the first in the text)."""
    ranked = F.sort_array(found, asc=False)
    overlap = lambda p, q: (p["start"] <= q["end"]) & (q["start"] <= p["end"])
    add = lambda kept, p: F.when(F.exists(kept, lambda q: overlap(p, q)), kept).otherwise(F.concat(kept, F.array(p)))
    return F.aggregate(ranked, F.slice(ranked, 1, 0), add)


def _names(found: Column) -> Column:
    """The licences of the passages that ``_apart`` keeps, in time that grows with their number.

    The passages are taken in the order of their places. Once the text has
    passed the best of those at hand, nothing that follows can overlap it. It
    is kept then, and what lies before it is settled apart from the rest. So
    only few passages are at hand at any time.
    """
    named = lambda passages: F.transform(passages, lambda p: p["licence"])

    def settle(done: Column, best: Column, following: Column) -> Column:
        before = F.filter(done["near"], lambda p: p["end"] < best["start"])
        behind = F.filter(done["near"], lambda p: p["start"] > best["end"])
        names = F.array_union(done["names"], F.concat(F.array(best["licence"]), named(_apart(before))))
        return F.struct(names.alias("names"), F.concat(behind, F.array(following)).alias("near"))

    def add(done: Column, placed: Column) -> Column:
        following = placed["passage"]
        more = F.struct(done["names"].alias("names"), F.concat(done["near"], F.array(following)).alias("near"))
        next_ = lambda best: F.when(best["end"] < following["start"], settle(done, best, following)).otherwise(more)
        return F.get(F.transform(F.array(F.array_max(done["near"])), next_), F.lit(0))

    by_place = F.sort_array(F.transform(found, lambda p: F.struct(p["start"].alias("at"), p.alias("passage"))))
    none = F.struct(F.array().cast("array<string>").alias("names"), F.slice(found, 1, 0).alias("near"))
    return F.aggregate(by_place, none, add, lambda done: F.array_union(done["names"], named(_apart(done["near"]))))


def licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """(doc_id, licence, similarity, licences): the licence notices in every document (doc_id, text).

    A notice is a passage that resembles a template and no other one more. It
    has at most ``(2 - least) / least`` times as many words as the template.

    ``licences`` lists all licences found, by name; ``licence`` is the one
    with the most similar notice (of equals, the last by name). Documents
    without a notice of similarity ``least`` or more, null texts among them,
    have nulls and an empty list.
    """
    notices = [notice(name, text, least) for name, text in templates]
    telling = sorted({p for n in notices for p in n.telling})
    signs = sorted({max(p.split(), key=_weight) for p in telling})
    rows = pick(docs, "doc_id", "text")
    rows = rows.select("doc_id", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORDS), "").alias("words"))
    joined = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    rows = rows.select("doc_id", F.when(F.arrays_overlap("words", _array(signs)) & (F.size("words") > 1), joined).otherwise(F.array()).alias("pairs"))
    rows = rows.select("doc_id", "pairs", F.array_intersect("pairs", _array(telling)).alias("told"))
    known = F.array(*[F.struct(*[(_array(v) if isinstance(v, list) else F.lit(v)).alias(k) for k, v in n._asdict().items()]) for n in notices])
    near = F.filter(known, lambda n: F.arrays_overlap(n["telling"], F.col("told")))
    similar = F.flatten(F.transform(near, lambda n: _similar(n, F.col("pairs"), least)))
    rows = rows.select("doc_id", similar.alias("found"))
    top = F.array_max("found")
    return rows.select("doc_id", top["licence"].alias("licence"), top["similarity"].alias("similarity"), F.array_sort(_names(F.col("found"))).alias("licences"))
