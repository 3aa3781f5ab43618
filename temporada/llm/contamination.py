"""Documents that hold passages of benchmark items.

An item is cut into windows of ten words; a shorter item is one window. A
document holds a window if its words stand there in a row. The search is a
set join with prefix filtering: windows and documents are sets of shingles of
five words, and a document that holds a window has all its shingles. So it is
enough to look for the rarest one, the window's necessary prefix. Where that
is met, the window must fit between the start and the end of the document,
and all its other shingles must follow at their places.

Everything runs on Spark's own functions. Shingles are words, not hashes, so
the comparison is exact. Documents are known by two hashes of their text:
equal texts are searched as one, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.llm.shared import is_small, lookup, pick, stored

WINDOW = 10
SHINGLE = 5
#: What separates words: all ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word before A-Z are in lower case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case. Other capitals stay, so only texts without any take the fast way."""
    others = text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]")
    return F.when(others, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN), lambda w: w != "")


def _runs(of: Column, size: int) -> Column:
    """All runs of ``size`` words: where they start (at), how many words are left from there, and the run as a text (shingle)."""
    run = lambda ws, i: F.struct(
        i.alias("at"), (F.size(ws) - i).alias("left"), F.concat_ws(" ", *[F.get(ws, i + k) for k in range(size)]).alias("shingle")
    )
    all_ = lambda ws: F.filter(F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - size, F.lit(0))), lambda i: run(ws, i)), lambda r: r["left"] >= size)
    # as an element of an array, the words are made once and not for every run
    return F.flatten(F.transform(F.array(of), all_))


def windows(items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The distinct windows (window, size, words: array) and the items that hold each (window, item_id)."""
    found = stored(pick(items, "item_id", "text").select("item_id", words(F.col("text")).alias("all")))
    size = F.least(F.size("all"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("all") - size + 1)
    found = found.where(F.size("all") > 0).select("item_id", size.alias("size"), F.explode(F.transform(starts, lambda i: F.slice("all", i, size))).alias("words"))
    found = stored(found.withColumn("window", F.array_join("words", " ")))
    return stored(found.select("window", "size", "words").distinct()), stored(found.select("window", "item_id").distinct())


def _matched(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join with a ``table`` that is sent to all tasks if it is small; if not, frequent keys are spread."""
    if is_small(table):
        return rows.join(F.broadcast(table), key)
    return lookup(rows, table.withColumn("_there", F.lit(True)), key, spread_by).where("_there").drop("_there")


def _met(texts: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """(text_a, text_b, at, left, shingle): where texts hold one of the ``shingles``."""
    places = None
    for size in sizes:
        some = texts.select("text_a", "text_b", F.inline(_runs(words(F.col("text")), size)))
        places = places.unionAll(some) if places else some
    return _matched(places, shingles, "shingle", "at")


def occurrences(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(text_a, text_b, start, size, window): where the texts of ``docs`` (text_a, text_b, text) hold a window.

    ``found`` has the distinct windows (window, size, words).
    """
    width = F.least("size", F.lit(SHINGLE))
    parts = found.select("window", "size", width.alias("width"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("size") - width + 1), lambda i: F.array_join(F.slice("words", i, width), " ")
    )).alias("offset", "shingle"))
    parts = stored(parts)
    sizes = sorted(r.width for r in parts.select("width").distinct().collect())  # at most SHINGLE values
    if not sizes:
        return parts.select(F.lit(0).cast("long").alias("text_a"), F.lit(0).cast("long").alias("text_b"), F.lit(0).alias("start"), "size", "window")
    met = stored(_met(docs, parts.select("shingle").distinct(), sizes).distinct())

    seen = met.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = parts.join(seen, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    first = F.min_by(F.struct("shingle", "offset"), F.struct("n", "offset")).alias("rarest")
    prefix = ranked.groupBy("window", "size").agg(first, F.count(F.lit(1)).alias("parts"), F.min("n").alias("n"))
    prefix = stored(prefix.where("n > 0").select("window", "size", "parts", "rarest.shingle", "rarest.offset"))
    rest = stored(parts.join(prefix.select("window"), "window", "left_semi").select("window", "offset", "shingle"))

    start = F.col("at") - F.col("offset")
    candidates = _matched(met, prefix, "shingle", "text_a").where((start >= 0) & (F.col("size") - F.col("offset") <= F.col("left")))
    candidates = candidates.select("text_a", "text_b", start.alias("start"), "size", "parts", "window")
    wanted = _matched(candidates, rest, "window", "text_a").select("text_a", "text_b", "start", "size", "parts", "window", (F.col("start") + F.col("offset")).alias("at"), "shingle")
    whole = wanted.join(met, ["text_a", "text_b", "at", "shingle"], "left_semi")
    whole = whole.groupBy("text_a", "text_b", "start", "size", "window", "parts").agg(F.count(F.lit(1)).alias("n"))
    return stored(whole.where("n = parts").select("text_a", "text_b", "start", "size", "window"))


def contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` has doc_id and text, ``items`` item_id and text. Words are runs
    of letters, digits and characters beyond ASCII, with A-Z in lower case.
    A word of a document is hit if it lies in a window of an item, wherever
    that stands in the document. Returns, for each row of ``docs``: doc_id,
    n_words, n_hit, n_items (items with a window there), items_sha256 (of
    their ids, sorted as texts and joined by commas) and contaminated.

    Null and empty texts have no words: such documents are clean, and such
    items are found nowhere. Repeated items count once; an item without an id
    hits words but is in no list. Other columns are ignored, and an empty
    table gives an empty result.
    """
    text = F.col("text")
    keys = {"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), text)}
    rows = pick(docs, "doc_id", "text").withColumns(keys)
    found, holders = windows(items, window)
    spots = occurrences(rows.where(text.isNotNull()), found)

    key = ["text_a", "text_b"]
    # a word is counted by the first window that reaches it
    spans = spots.groupBy(*key, "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    before = F.max("end").over(Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    hits = spans.withColumn("new", new).groupBy(*key).agg(F.sum("new").alias("n_hit"))
    names = _matched(spots.select(*key, "window").distinct(), holders, "window", "text_a")
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids")
    hits = hits.join(names.groupBy(*key).agg(ids), key, "left")
    hits = stored(hits.select(F.struct(*key).alias("key"), "n_hit", F.size("ids").alias("n_items"), F.array_join("ids", ",").alias("ids")))

    n_words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))
    out = rows.select("doc_id", n_words.cast("long").alias("n_words"), F.struct(*key).alias("key"))
    out = out.join(F.broadcast(hits), "key", "left") if is_small(hits) else lookup(out, hits, "key", "doc_id")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
