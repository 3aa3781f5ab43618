"""Spelling variants: words one letter apart, each led to its most frequent form.

Candidates come from an index of variable-length grams. A gram grows letter by
letter while it is frequent among the words, so most grams are rare and few
words share one. Every place of a word starts one gram, which depends on its
own letters only. One changed letter therefore affects only the grams that
cover it; the most that any letter affects is the word's bound. Two words one
letter apart share all their other grams, so lists have to be merged only for
the rarest ones: one more than the bound. Shared grams must stand at fitting
places in words of fitting length, and each candidate is compared in full.

Few lists stay long, those of the most common endings and beginnings. Their
words are compared through the texts left when one letter is taken out, of
which every word has one for each letter. This loses no pair either.

Spark counts words and grams, since it spills what a task can't hold; Python
tasks would hold them as objects, beside the memory that Spark plans with.
Tables with a row for each word or more are joined by shuffles (``merge``).
Their files are so much smaller than their rows in memory that Spark would
broadcast them, and the driver would have to hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.llm.contamination import ascii_lower
from temporada.llm.shared import lookup, pick, stored

LETTER = "[A-Za-zÀ-ÿ]"
#: Letters in a gram. Words must have more letters than the longest gram, or one change could affect all their grams.
SHORTEST, LONGEST = 2, 5
#: A gram in more places than this grows by a letter, if it can.
COMMON = 50
#: Common grams in the dictionary, at most: it is sent to all tasks.
DICTIONARY = 200_000
#: A longer list of words is compared through its words without a letter.
LIST = 256


def word_counts(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """(word, n): the words of at least ``letters`` letters that occur ``least`` times, A-Z in lower case."""
    runs = pick(docs, "text").select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{letters},}}"), F.lit(0))).alias("run"))
    counted = runs.select(ascii_lower(F.col("run")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return stored(counted.where(F.col("n") >= least))


def common_grams(words: DataFrame) -> dict[str, int]:
    """The grams that more than COMMON words hold, and how many; a word has a blank at either end."""
    whole = F.concat(F.lit(" "), "word", F.lit(" "))

    def runs(size: int) -> F.Column:
        return F.transform(F.sequence(F.lit(1), F.length(whole) - size + 1), lambda at: F.substr(whole, at, F.lit(size)))

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    limit = max(COMMON, places * (LONGEST - SHORTEST + 1) // DICTIONARY)
    found = words.select(F.explode(F.concat(*[runs(size) for size in range(SHORTEST, LONGEST + 1)])).alias("gram"))
    counted = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return {r.gram: r.n for r in counted.where(F.col("n") > limit).collect()}  # at most DICTIONARY rows


def grams(word: str, common: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) of every gram of a word."""
    whole, out = f" {word} ", []
    for i in range(len(whole) - SHORTEST + 1):
        size = SHORTEST
        while size < LONGEST and i + size < len(whole) and whole[i : i + size] in common:
            size += 1
        out.append((i, whole[i : i + size]))
    return out


def rarest(word: str, common: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a word, of which every word one letter apart shares one."""
    found = grams(word, common)
    bound = max(sum(i <= at < i + len(gram) for i, gram in found) for at in range(len(word) + 2))
    return sorted(found, key=lambda g: (common.get(g[1], 0), g[1], g[0]))[: bound + 1]


def _apart(a: str, b: str) -> F.Column:
    """Whether two words are one letter apart; most are told apart by the sets of their letters."""
    other = F.bit_count(F.col(f"{a}_letters").bitwiseXOR(F.col(f"{b}_letters"))) <= 2
    return other & (F.levenshtein(a, b, 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b, a_n, b_n): all pairs of words exactly one inserted, deleted or replaced letter apart, each once.

    ``words`` (word, n) has each word once, of more letters than LONGEST.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                letters = 0
                for c in word:
                    letters |= 1 << ord(c) % 63
                rows += [(gram, at, len(word), word, n, letters) for at, gram in rarest(word, common.value)]
            yield pd.DataFrame(rows, columns=["gram", "at", "size", "word", "n", "letters"])

    entries = words.mapInPandas(index, "gram string, at int, size int, word string, n long, letters long")
    side = lambda s: [F.col("word").alias(s), F.col("n").alias(f"{s}_n"), F.col("letters").alias(f"{s}_letters")]
    entries = stored(entries.withColumn("list", F.xxhash64("gram", "at", "size")))
    # a word of the same length has the gram at the same place, one with a letter more there or one place later
    fitting = F.array(*[F.xxhash64("gram", F.col("at") + at, F.col("size") + more) for at, more in ((0, 0), (0, 1), (1, 1))])
    probes = entries.select(*side("a"), F.explode(fitting).alias("list"))
    long = stored(entries.groupBy("list").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > LIST).select("list"))

    lists = entries.select(*side("b"), "list")
    pairs = probes.join(long, "list", "left_anti").join(lists.join(long, "list", "left_anti").hint("merge"), "list")
    pairs = pairs.where(((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))) & _apart("a", "b"))
    pairs = pairs.select("a", "b", "a_n", "b_n")

    rest = probes.select("list", *[F.col(f"a{x}").alias(f"b{x}") for x in ("", "_n", "_letters")]).unionByName(lists)
    rest = rest.join(long, "list", "left_semi").drop("list").distinct()
    shorter = F.transform(F.sequence(F.lit(1), F.length("b")), lambda i: F.concat(F.substr("b", F.lit(1), i - 1), F.substr("b", i + 1)))
    left = stored(rest.select("*", F.explode(F.array_distinct(F.concat(F.array("b"), shorter))).alias("left")))
    other = left.select("left", *[F.col(f"b{x}").alias(f"a{x}") for x in ("", "_n", "_letters")])
    met = other.join(left.hint("merge"), "left").where(((F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))) & _apart("a", "b"))
    return stored(pairs.unionAll(met.select("a", "b", "a_n", "b_n")).distinct())


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Forms make no circle; each round doubles the steps."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(lookup(reached, ahead, "root", "word"))
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return reached


def variants(docs: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The words of a corpus with the more frequent form that each may be a variant of.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in
    ``docs`` (text), A-Z in lower case, of at least ``letters`` letters (6 or
    more) and ``least`` occurrences (n). Words are near if one inserted,
    deleted or replaced letter apart. The form of a word is its most frequent
    near word, the first in order among equals, if that occurs at least
    ``times`` (2 or more) as often. The root is where forms lead.

    Returns word, form, root, n, n_near (number of near words) and form_n. A
    word without a form has null there and is its own root. Null and empty
    texts have no words; other columns are ignored; an empty table gives an
    empty result.
    """
    if letters <= LONGEST or times < 2:
        raise ValueError(f"words need more than {LONGEST} letters, and forms at least twice the occurrences")
    words = word_counts(docs, letters, least)
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    both = both.unionAll(pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.join(near.hint("merge"), "word", "left").withColumn("known", -F.col("best.less") >= times * F.col("n"))
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("known"), F.col("best.form")).alias("form"), F.when(F.col("known"), -F.col("best.less")).alias("form_n"),
    ))
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
