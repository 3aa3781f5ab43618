"""Schools that were entered twice, found by place and name.

Names are compared without case, accents and extra blanks. Equal names are
grouped first. Different names of a place meet where they are equal after one
character is left out of each: all names one typing error apart do, and few
others. So no two schools of a place are compared without a reason.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables


def cleaned(name: str | None) -> str | None:
    """A name in lower case, without accents, with single blanks between its words."""
    if name is None:
        return None
    parts = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in parts if unicodedata.category(c) != "Mn").split()) or None


def one_error(a: Column, b: Column) -> Column:
    """Whether one character added, left out or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b
    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return F.when(a == b, False).otherwise((F.levenshtein(a, b, 1) == 1) | swap)


def school_duplicates(t: CrmTables) -> DataFrame:
    """(partner_id, duplicate_of, errors): schools that look like one with a lower id.

    ``duplicate_of`` is the school of the same place with the fewest errors in
    its name (0 or 1), the lowest id among equals. Schools without a place or
    a name look like no other.
    """

    @F.pandas_udf("string")
    def clean(names: pd.Series) -> pd.Series:  # Spark has no function that takes accents apart
        return pd.Series([cleaned(n) for n in names], dtype=object)

    schools = t.partners.where(F.col("state_id").isNotNull()).select("id", "state_id", clean("display_name").alias("name"))
    schools = checkpointed(schools.where(F.col("name").isNotNull()))
    names = checkpointed(schools.groupBy("state_id", "name").agg(F.min("id").alias("first")))

    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64("state_id", F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1))))
    keys = names.select("*", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("state_id", "name")), without))).alias("key"))
    keys = checkpointed(keys)
    earlier = keys.select("key", *[F.col(c).alias(f"_{c}") for c in names.columns])
    # a school can only look like one with a lower id, so a name is compared with those that came before it
    pairs = keys.join(earlier, "key").where((F.col("_first") < F.col("first")) & (F.col("state_id") == F.col("_state_id")) & one_error(F.col("name"), F.col("_name")))
    near = pairs.groupBy("state_id", "name").agg(F.min("_first").alias("near"))

    # the first school of a name may look like one with another name; all others have the first one before them
    firsts = names.join(near, ["state_id", "name"]).select(F.col("first").alias("partner_id"), F.col("near").alias("duplicate_of"), F.lit(1).alias("errors"))
    repeated = schools.join(names, ["state_id", "name"]).where("first < id")
    return firsts.unionAll(repeated.select(F.col("id").alias("partner_id"), F.col("first").alias("duplicate_of"), F.lit(0).alias("errors")))
