"""Phrases of a corpus whose words occur together far more often than chance.

Every run of words gets a Rabin-Karp fingerprint: the difference of two prefix
sums of a polynomial, so numpy hashes all runs of a block of text at once.
Spark adds up how often each fingerprint occurs. That happens in three
passes: single words, pairs of frequent words, and longer runs in which all
pairs are frequent. Only frequent fingerprints pass on, as a bitmap of
bounded size.

A last pass reads the text of the frequent runs. In each block, a fingerprint
points to one place where it occurs, and all its other occurrences are
compared with the words there. Spark then counts phrases by their text, so
fingerprints that collide cost time, not correctness. A task holds the phrases
of one block only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.llm.shared import lookup, pick, stored

LONGEST = 5
#: Bytes of text that are hashed at once; arrays of some fifty times that size are needed for it.
BLOCK = 1 << 19
#: Fingerprints that a task adds up before it passes them on.
HELD = 1 << 20
#: Phrases that a task writes out at once.
WRITTEN = 1 << 16
#: The bitmap of frequent fingerprints has at most this many bits (32 MB). Beyond some ten million frequent phrases it lets
#: more rare ones pass, which are then counted in vain.
BITMAP = 1 << 28
#: The bits of one piece of a bitmap that Spark builds.
PIECE = 1 << 15

# What a byte is: part of a word, a blank, or the end of a piece.
KIND = np.zeros(256, dtype=np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all the others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTES = _mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The polynomial hash of ``values[start:end]``, for many spans at once."""
    up, down = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[end] - sums[start]) * down[start]


class Words(NamedTuple):
    """The words of a block of text, in order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    prints: np.ndarray


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, row, row_start): the texts of a batch in blocks that end with a line, and the rows that they hold."""
    column = batch.column(0)
    texts = column.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = min(at + BLOCK, last)
        lines = np.flatnonzero(data[at:end] == 10)
        while not len(lines):  # one long line
            end = min(2 * end - at, last)
            lines = np.flatnonzero(data[at:end] == 10)[:1]
        end = at + int(lines[-1]) + 1
        rows = np.arange(np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, end, side="left"))
        yield LOWER[data[at:end]], rows, np.maximum(offsets[rows] - at, 0)
        at = end


def _words(text: np.ndarray, languages: np.ndarray, row_start: np.ndarray) -> Words:
    kind = KIND[text]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    piece = np.cumsum(kind == 2, dtype=np.int32)[start] if len(start) else np.zeros(0, dtype=np.int32)
    row = np.searchsorted(row_start, start, side="right") - 1
    return Words(text, start, end, piece, languages[row], _mixed(spans(BYTES[text], start, end)))


def _is_in(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Known(NamedTuple):
    """A bitmap of frequent fingerprints, for runs of up to ``longest`` words."""

    bitmap: np.ndarray | None
    longest: int


def _found(words: Words, sizes: tuple[int, ...], known: Known, salt: np.ndarray, mask: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, places, prints) of the runs of these sizes within a piece.

    Runs that are known to be rare, or hold one that is, are left out.
    """
    fits = np.ones(len(words.start), dtype=bool)
    for size in range(1, max(sizes) + 1):
        if size > 1:
            fits = fits[:-1] & fits[1:]
        if size == 2:
            fits &= words.piece[:-1] == words.piece[1:]
        at = np.flatnonzero(fits)
        if not len(at):
            return
        # the fingerprint depends on the language too
        prints = _mixed(spans(words.prints, at, at + size) ^ salt[words.language[at]] ^ np.uint64(size)) & np.uint64(mask)
        if size <= known.longest:
            hit = _is_in(known.bitmap, prints)
            fits[at[~hit]] = False
            at, prints = at[hit], prints[hit]
        if size in sizes:
            yield size, at, prints


def _totals(prints: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(prints)
    prints, n = prints[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])) if len(prints) else np.zeros(0, dtype=int)
    return prints[first], np.add.reduceat(n, first) if len(first) else n


def _salts(languages: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The names of the languages of a batch, a salt for each, and the number of each row's language."""
    coded = languages.dictionary_encode()
    names = coded.dictionary.to_pylist()
    return names, np.array([xxhash.xxh64_intdigest(x) for x in names], dtype=np.uint64), coded.indices.to_numpy()


def _frequent(texts: DataFrame, sizes: tuple[int, ...], known: Known, least: int, mask: int) -> DataFrame:
    """(print): the fingerprints of runs of these sizes that occur ``least`` times."""
    known_ = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, n = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        new: list[np.ndarray] = []

        def added() -> tuple[np.ndarray, np.ndarray]:
            both = np.concatenate([prints, *new])
            new.clear()
            return _totals(both, np.concatenate([n, np.ones(len(both) - len(n), dtype=np.int64)]))

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], ["print", "n"])

        for batch in batches:
            _, salt, language = _salts(batch.column(1))
            for text, rows, row_start in _blocks(batch):
                words = _words(text, language[rows], row_start)
                new += [p for _, _, p in _found(words, sizes, known_.value, salt, mask)]
                if sum(map(len, new)) > HELD // 2:
                    prints, n = added()
                if len(prints) > HELD:
                    yield passed_on()
                    prints, n = prints[:0], n[:0]
        prints, n = added()
        yield passed_on()

    counted = texts.mapInArrow(count, "print long, n long")
    return stored(counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print"))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bitmap of fingerprints, sixteen bits for each within the bounds; only the bitmap reaches the driver."""
    bits = min(BITMAP, max(PIECE, 1 << int(16 * prints.count()).bit_length()))
    at = F.col("print").bitwiseAND(F.lit(bits - 1)) + 1  # Spark numbers the bits of a bitmap from 1
    pieces = prints.groupBy(F.bitmap_bucket_number(at).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for r in pieces.toLocalIterator():
        some = np.frombuffer(r.bits, dtype=np.uint8)
        begin = (r.piece - 1) * PIECE // 8
        bitmap[begin : begin + len(some)] = some
    return bitmap


def _same_words(words: Words) -> np.ndarray:
    """A number for each word that is the same exactly for equal words."""
    _, first, number = np.unique(words.prints, return_index=True, return_inverse=True)
    size, model = words.end - words.start, first[number]
    if (size == size[model]).all():
        letters = np.flatnonzero(KIND[words.text] == 0)
        if (words.text[letters] == words.text[letters + np.repeat(words.start[model] - words.start, size)]).all():
            return number
    known: dict[bytes, int] = {}  # fingerprints of different words collide
    return np.array([known.setdefault(words.text[a:b].tobytes(), len(known)) for a, b in zip(words.start, words.end)])


def _groups(prints: np.ndarray, at: np.ndarray, size: int, same: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, n): where each distinct run stands first, and how often it occurs."""
    _, first, number, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    runs = np.stack([language[at], *[same[at + k] for k in range(size)]], axis=1)
    if not (runs == runs[first[number]]).all():  # fingerprints of different runs collide
        _, first, n = np.unique(runs, axis=0, return_index=True, return_counts=True)
    return at[first], n


def _spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with one blank after each, and where each starts there; one more start marks the end."""
    start = np.concatenate([[0], np.cumsum(words.end - words.start + 1)])
    letter = np.ones(start[-1], dtype=bool)
    letter[start[1:] - 1] = False
    text = np.full(start[-1], 0x20, dtype=np.uint8)
    text[letter] = words.text[KIND[words.text] == 0]
    return text, start


def _cut(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of ``text[start:end]``, for many spans at once."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    data = text[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(start), buffers).cast(pa.binary())


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST, print_bits: int = 64) -> DataFrame:
    """(lang, phrase, words, n): all runs of up to ``longest`` words that occur ``least`` times in their language.

    The empty phrase, of no words, counts all words of a language. See
    ``collocations`` for words and languages. Fewer ``print_bits`` make
    fingerprints collide, which changes nothing but the time taken.
    """
    mask = (1 << print_bits) - 1
    # the line end closes the last piece of each text
    texts = pick(docs, "text", "lang").select(
        F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")
    )
    frequent, known = None, Known(None, 0)
    for sizes in [(1,), (2,), tuple(range(3, longest + 1))]:
        if sizes and sizes[0] <= longest:
            new = _frequent(texts, sizes, known, least, mask)
            frequent = frequent.unionAll(new) if frequent else new
            known = Known(_bitmap(frequent), sizes[-1])
    known_ = docs.sparkSession.sparkContext.broadcast(known)

    def counted_phrases(langs: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        sizes = pa.array(np.full(len(n), size, dtype=np.int32))
        return pa.RecordBatch.from_arrays([langs, sizes, phrases, pa.array(n, pa.int64())], ["lang", "words", "phrase", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, salt, language = _salts(batch.column(1))
            langs, total = pa.array(names, pa.string()), np.zeros(len(names), dtype=np.int64)
            for text, rows, row_start in _blocks(batch):
                words = _words(text, language[rows], row_start)
                total += np.bincount(words.language, minlength=len(names))
                if not len(words.start):
                    continue
                same, (spaced, start) = _same_words(words), _spaced(words)
                for size, at, prints in _found(words, tuple(range(1, longest + 1)), known_.value, salt, mask):
                    at, n = _groups(prints, at, size, same, words.language)
                    for i in range(0, len(at), WRITTEN):
                        some = at[i : i + WRITTEN]
                        phrase = _cut(spaced, start[some], start[some + size] - 1)
                        yield counted_phrases(langs.take(pa.array(words.language[some])), size, phrase, n[i : i + WRITTEN])
            yield counted_phrases(langs, 0, pa.array([b""] * len(names), pa.binary()), total)

    counted = texts.mapInArrow(read, "lang string, words int, phrase binary, n long")
    summed = counted.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return stored(summed.where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """The phrases of each language whose parts keep together most.

    ``docs`` has text and lang; a null language is ``und``, a null or empty
    text has no words, and other columns and repeated rows are fine. Texts
    are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    words are what blanks and tabs separate. A phrase is a run of 2 to
    ``longest`` words within a piece that occurs ``least`` times or more.

    Cut in two, a phrase that occurs ``a`` times has parts that occur ``l``
    and ``r`` times among ``n`` words; its score is 1000 a n / (l r), rounded
    down, at its weakest cut. Phrases that only occur within one longer phrase
    are left out. Returns lang, rank, phrase, a, l, r, n and score of the
    first ``top`` phrases of each language, ties by frequency, then by phrase.
    An empty table gives an empty result.
    """
    counts = phrase_counts(docs, least, longest)
    total = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    whole = F.split("phrase", " ")
    k = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), whole.alias("all"), k.alias("k"))
    part = lambda start, size: F.concat_ws("\u0001", "lang", F.array_join(F.slice("all", start, size), " "))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = counts.where((F.col("words") > 0) & (F.col("words") < longest)).select(F.concat_ws("\u0001", "lang", "phrase").alias("part"), "n")
    for side, n in (("left", "l"), ("right", "r")):  # a frequent word is a part of very many phrases
        cuts = lookup(cuts, parts.select(F.col("part").alias(side), F.col("n").alias(n)), side, "phrase")
    cuts = stored(lookup(cuts, total, "lang", "phrase"))

    cuts = cuts.withColumn("score", F.expr("(1000 * cast(a as decimal(19,0)) * cast(total as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(weakest)
    # the words before the last and those after the first make up the two longest parts
    inner = cuts.where("k = words - 1 and l = a").select(F.col("left").alias("part"))
    inner = inner.unionAll(cuts.where("k = 1 and r = a").select(F.col("right").alias("part"))).distinct()
    free = scored.join(inner, F.concat_ws("\u0001", "lang", "phrase") == inner["part"], "left_anti")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(32)).alias("share"))
    # each share of a language is ranked first, so that no task sorts a whole language
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    rows = rows.withColumn("rank", rank("lang", "share")).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", rank("lang")).where(F.col("rank") <= top)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
