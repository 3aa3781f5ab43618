"""Judging web addresses before they are fetched or kept.

Rules for hosts and paths decide first. All other addresses are judged by
their words: names are split into words by the likeliest segmentation
(Viterbi search over a unigram model counted in a corpus), and a multinomial
naive Bayes model scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.llm.shared import pick, stored

#: (rule, allow or block); a rule is a host, with its subdomains, and the start of a path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Typical words of addresses to block, topic by topic: sex, gambling, medicines, money, imitations, piracy, advertising.
BLOCKED = """
adult adults porn porno xxx sex sexy nude naked erotic escort escorts fetish webcam cams milf hentai hookup hookups
casino casinos poker roulette blackjack jackpot jackpots slots bet bets betting gambling bookmaker lottery lotto wager
pill pills viagra cialis levitra pharmacy steroids tramadol xanax valium slimming detox
payday loan loans forex crypto bitcoin profits millionaire earn cash
replica replicas counterfeit rolex cheap discount discounts
warez torrent torrents keygen crack cracked pirated nulled serials
ads adserver advert adverts advertising popup popups banner banners affiliate affiliates tracker trackers tracking
clicks spam spammer backlinks phishing malware win winner bonus prize prizes
""".split()
#: Words of harmless addresses, topic by topic: learning, public life, culture, home, technology, trade, everyday words.
HARMLESS = """
school university college library science history research journal course learn teacher student lesson
news press weather government council city town community police court health hospital museum church travel
music art film theatre book books poetry gallery photo camera video radio magazine review
garden recipe recipes kitchen food family kids house home baby animal animals farm
software computer data code docs wiki forum support help download linux cloud mail search
team club sport sports football market office jobs hotel bank insurance service services group
the and of to for my our your world day daily today
""".split()
#: Words that addresses of both kinds are made of.
EITHER = """
www com net org info example en de fr es index page home article about contact shop store blog html
online free now best new web site
""".split()
#: Added to every count, so that unseen words don't decide alone.
RARE = 0.1
#: Share of the example words in the unigram model; the rest comes from the counted corpus.
EXAMPLES = 0.05
#: The unigram model's cost of every part of a name. It keeps short words from being found by chance in longer ones.
PART = 6.0
#: Its further costs of an unknown part, and of each letter in it.
UNKNOWN, LETTER = math.log(100), math.log(26)
#: Words rarer than this share of a corpus are as unlikely as unknown ones, and not kept. This bounds the model's size.
LEAST_SHARE = 1e-6
TOKEN = re.compile(r"[^\W\d_]+|\d+")


class Judge(NamedTuple):
    """Word costs for the segmentation with the lengths of these words, and the naive Bayes model."""

    costs: dict[str, float]
    lengths: list[int]
    scores: dict[str, float]
    unknown: float
    prior: float


def word_counts(texts: DataFrame) -> tuple[dict[str, int], int]:
    """How often each word occurs in ``texts`` (text), without the rarest words, and the sum over all words."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {r.word: r.n for r in counts.where(F.col("n") >= LEAST_SHARE * total).toLocalIterator()}, total


def visible(html: str) -> Column:
    """The text of a page without scripts, styles and tags; one that isn't closed runs to the end of the page."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<[a-z/!?][^>]*(>|\z)", " ")


def learn(
    blocked: list[str], harmless: list[str], prior: float = 0.1, counts: dict[str, int] | None = None, total: int = 0
) -> Judge:
    """A judge from example words and from the word ``counts`` of a corpus of ``total`` words.

    ``prior`` is the share of addresses expected to be blocked.
    """
    bad, good = Counter(blocked), Counter(harmless)
    both, counts = bad + good, counts or {}
    share = lambda w: EXAMPLES * both[w] / both.total() + (1 - EXAMPLES) * counts.get(w, 0) / max(total, 1)
    costs = {w: PART - math.log(share(w)) for w in {*both, *counts}}
    log = lambda counts, w: math.log((counts[w] + RARE) / (counts.total() + RARE * len(both)))
    # The share of words seen once estimates how likely the next word is a new one.
    new = lambda counts: math.log((sum(n == 1 for n in counts.values()) + RARE) / (counts.total() + RARE))
    scores = {w: log(bad, w) - log(good, w) for w in both}
    return Judge(costs, sorted({len(w) for w in costs}), scores, new(bad) - new(good), math.log(prior / (1 - prior)))


def segment(name: str, judge: Judge) -> list[str]:
    """The likeliest split of a name into known words and unknown parts."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    part = (math.inf, 0)
    for end in range(1, len(name) + 1):
        # the unknown part that ends here: the one before with a letter more, or a new one
        part = min((part[0] + LETTER, part[1]), (best[end - 1][0] + PART + UNKNOWN + LETTER, end - 1))
        options = [part]
        for length in judge.lengths:
            if length > end:
                break
            cost = judge.costs.get(name[end - length : end])
            if cost is not None:
                options.append((best[end - length][0] + cost, end - length))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def score(host: str, path: str, judge: Judge) -> float:
    """The log odds that an address is to be blocked; every part of every name counts."""
    names = TOKEN.findall(host) + TOKEN.findall(path.lower())
    return judge.prior + sum(judge.scores.get(part, judge.unknown) for name in names for part in segment(name, judge))


def judge_from(docs: DataFrame, pages: DataFrame) -> Judge:
    """A judge that knows the words of all documents (text) and pages (html)."""
    counts, total = word_counts(pick(docs, "text").union(pick(pages, "html").select(visible("html"))))
    return learn(BLOCKED + EITHER, HARMLESS + EITHER, counts=counts, total=total)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, with its verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judged(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, judge: Judge | None = None
) -> DataFrame:
    """(page_id, host, path, rule, verdict, log_odds): allow or block for every row of ``pages`` (page_id, url).

    ``rules`` is a short list; the longest one that fits decides. Without one,
    the words decide: log_odds above 0 mean block. The default ``judge`` knows
    the example words only; see ``judge_from`` for one that knows a corpus. A null address, or one
    without ``://``, has an empty host and path and is allowed.
    """
    model = judge or learn(BLOCKED + EITHER, HARMLESS + EITHER)

    @F.pandas_udf("double")
    def by_words(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=50_000)(lambda host, path: score(host, path, model))
        return pd.Series([known(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    url = F.col("url")
    rows = pick(pages, "page_id", "url").select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("log_odds", by_words("host", "path")).withColumn("found", _first_rule(F.col("host"), F.col("path"), rules))
    by_method = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_method).alias("verdict"), "log_odds")
