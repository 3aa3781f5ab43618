"""Quality rules learned as a decision list, applied as plain Spark expressions.

Each document is described by a few statistics. From labelled documents,
sequential covering grows one rule after the other: a conjunction of
thresholds that picks out bad documents, pruned on documents it was not grown
on. The rules become one ordered conditional expression, so judging a corpus
needs nothing but Spark SQL.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.llm.shared import labelled, numbered, pick, words

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 6000
#: A rule must be right this often on documents it was not grown on.
PRECISION = 0.95
RULES, CONDITIONS, CUTS = 12, 4, 40
#: Words in a window that counts as repeated text.
WINDOW = 5


class Condition(NamedTuple):
    """``feature`` is at most, or above, a ``limit``."""

    feature: str
    above: bool
    limit: float


Rule = tuple[Condition, ...]

#: What the rules look at: a count, or a count for each unit of another.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "marks": ("n_marks", "n_words"),
    "upper_case": ("n_upper", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct", "n_words"),
    "line_length": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the statistics of column ``text`` added.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are counts;
    n_lines, n_distinct, n_upper and n_marks serve the learned rules. A null
    text has no words, lines or characters.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    near = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    last = F.size("_words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), near)).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_windows", windows)
    # Only texts with some repeated window are sorted to find where the windows stand.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_pairs", F.when(repeated, pairs))
    twin = lambda p, k: (p["h"] == F.get("_pairs", k - 1)["h"]) | (p["h"] == F.get("_pairs", k + 1)["h"])
    places = F.transform("_pairs", lambda p, k: F.when(F.coalesce(twin(p, k), F.lit(False)), p["i"]))
    df = df.withColumn("_places", F.sort_array(F.filter(places, lambda i: i.isNotNull())))
    covered = F.transform("_places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW))))
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern)).cast("long")
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_distinct": F.size(F.array_distinct("_hashes")).cast("long"),
        "n_upper": count(r"\p{Lu}"),
        "n_marks": count(r"[!?]"),
    }).drop("_words", "_lines", "_hashes", "_windows", "_pairs", "_places")


def _feature(name: str) -> Column:
    over, by = FEATURES[name]
    return F.col(over).cast("double") if by is None else F.coalesce(F.try_divide(F.col(over), F.col(by)), F.lit(0.0))


def _covered(x: np.ndarray, rule: Rule) -> np.ndarray:
    """Which rows meet all conditions; columns stand in the order of FEATURES."""
    met = np.ones(len(x), dtype=bool)
    for c in rule:
        column = x[:, [*FEATURES].index(c.feature)]
        met &= column > c.limit if c.above else column <= c.limit
    return met


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    while len(rule) < CONDITIONS:
        met = _covered(x, rule)
        all_, hits = met.sum(), (met & bad).sum()
        if not hits or hits == all_:
            break
        best, gain = None, 1e-9
        for k, name in enumerate(FEATURES):
            for limit in np.unique(np.quantile(x[met, k], np.linspace(0, 1, CUTS + 1)[:-1])):
                for above in (True, False):
                    now = met & ((x[:, k] > limit) == above)
                    right = (now & bad).sum()
                    if right:
                        gained = right * (np.log2(right / now.sum()) - np.log2(hits / all_))
                        if gained > gain:
                            best, gain = Condition(name, above, float(limit)), gained
        if best is None:
            break
        column = x[met, [*FEATURES].index(best.feature)]
        following = column[column > best.limit].min()  # the limit stands half way between two values
        rule += (best._replace(limit=float(best.limit + following) / 2),)
    return rule


def _worth(x: np.ndarray, bad: np.ndarray, rule: Rule) -> float:
    met = _covered(x, rule)
    right = (met & bad).sum()
    return (2 * right - met.sum()) / max(1, met.sum())


def learn_rules(x: np.ndarray, bad: np.ndarray) -> tuple[Rule, ...]:
    """An ordered list of rules that pick out bad rows, by sequential covering.

    Every third row serves to prune: conditions are dropped from the end while
    that makes the rule no worse there. Learning ends when a rule falls short
    of PRECISION on those rows.
    """
    rules: list[Rule] = []
    left, prune = np.ones(len(x), dtype=bool), np.arange(len(x)) % 3 == 2
    while len(rules) < RULES and (left & bad).any():
        grow, test = left & ~prune, left & prune
        rule = _grow(x[grow], bad[grow])
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (_worth(x[test], bad[test], r), -len(r)))
        met = _covered(x, rule)
        right, all_ = (met & test & bad).sum(), (met & test).sum()
        if right < 3 or right < PRECISION * all_:
            break
        rules.append(rule)
        left &= ~met
    return tuple(rules)


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Rule, ...]:
    """Rules from labelled documents: ``labels`` has doc_id and quality (0 is bad).

    At most ``rows`` labels of ``docs``, chosen by the hash of their doc_id,
    are used; null ones are not. Of several texts with the same doc_id, the first in
    order is used. Without labels there are no rules.
    """
    sample = labelled(docs, labels, ("quality",), rows)
    found = with_statistics(sample, "text").select(F.xxhash64("doc_id").alias("at"), "quality", *[_feature(f).alias(f) for f in FEATURES])
    table = sorted(tuple(r) for r in found.collect())
    x = np.array([r[2:] for r in table], dtype=float).reshape(-1, len(FEATURES))
    return learn_rules(x, np.array([r[1] == 0 for r in table], dtype=bool))


def passes(rules: tuple[Rule, ...]) -> Column:
    """The decision list as one conditional expression over the statistics: false at the first rule that fits."""
    verdict: Column | None = None
    for rule in rules:
        fits = F.lit(True)
        for c in rule:
            fits = fits & (_feature(c.feature) > c.limit if c.above else _feature(c.feature) <= c.limit)
        verdict = F.when(fits, False) if verdict is None else verdict.when(fits, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


#: Too few words, or more than a fifth of them in repeated windows.
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def judged(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Base statistics and verdict of every document (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept. Texts that fail the base test, null
    and empty ones among them, are not kept; the rules decide on the others.
    """
    df = with_statistics(pick(docs, "doc_id", "text"), "text").withColumn("base_failed", F.expr(BASE_FAILED))
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & passes(rules)).alias("kept"),
    )


def kept(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judged`` keeps."""
    df = with_statistics(numbered(docs), f"_{docs.columns.index('text')}")
    # Spark would move a plain filter below the statistics and repeat their expressions many times over; exploding
    # one element for each row to keep selects the same rows in place
    df = df.withColumn("_keep", F.explode(F.when(~F.expr(BASE_FAILED) & passes(rules), F.array(F.lit(1)))))
    return df.select(*[f"_{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)
