"""Packing tokenised documents into as few fixed-length training sequences as possible.

Best-fit decreasing runs over the histogram of piece lengths, not over the
pieces: its cost depends on the number of different lengths only. The result
is a table of slots for runs of equal lengths. Each piece is then ranked among
the pieces of its length and takes the slot of that rank.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from temporada.llm.shared import pick, stored

#: Shares into which the pieces of one length are dealt before they are ranked.
SHARES = 256
#: The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The faster encoder fails on close to a million white-space characters in a row; from this many on, the other one takes over.
BLANKS = 100_000
LONG_BLANKS = re.compile(r"\s{1000,}")


class Encoder:
    """Token ids as a byte-level BPE tokenizer file defines them.

    The file's vocabulary is run by the faster of two equivalent encoders.
    Texts that hold one of the file's added tokens, or very many blanks in a
    row, go through the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = [t["content"] for t in spec["added_tokens"]]
        # Vocabulary files spell each byte as one visible character.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        spelled = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(spelled[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without added start or end tokens."""
        blank = len(text) >= BLANKS and any(len(run) >= BLANKS for run in LONG_BLANKS.findall(text))
        if blank or any(t in text for t in self.added):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def cut(count: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``count`` tokens: full ones, but for a shorter first one."""
    first = count % limit or limit
    return [(0, min(first, count)), *((s, limit) for s in range(first, count, limit))]


def tokenised(docs: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens in pieces of at most ``limit``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. ``end_id``
    closes each document. ``ids`` holds little-endian unsigned 32-bit
    integers. A null text is an empty one: a piece with the end alone. A null
    doc_id stays null.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows = []
                some = batch.iloc[begin : begin + 256]
                for doc_id, text in zip(some["doc_id"], some["text"]):
                    ids = np.array([*encoder.encode(text or ""), end_id], dtype="<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), limit)):
                        rows.append((doc_id, piece, start, length, ids[start : start + length].tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # As text, ids stay exact in pandas where some are null.
    rows = pick(docs, "doc_id", "text").select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    pieces = rows.mapInPandas(run, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def plan(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, rank, sequence, offset, count): the pieces of this
    length with ranks from ``rank`` on go to the sequences from ``sequence``
    on, at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences
    free: list[int] = []  # the keys of room, sorted
    opened = 0

    def put(left: int, sequence: int, count: int) -> None:
        if left and count:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((sequence, count))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(free, length)
            if at == len(free):  # nothing fits: open as many sequences as these pieces fill
                new = -(-waiting // (limit // length))
                put(limit, opened, new)
                opened += new
                at = len(free) - 1
            left = free[at]
            sequence, count = room[left].pop()
            if not room[left]:
                del room[left], free[at]
            taken = min(waiting, count)
            put(left, sequence + taken, count - taken)
            put(left - length, sequence, taken)
            runs.append((length, rank, sequence, limit - left, taken))
            rank, waiting = rank + taken, waiting - taken
    return runs


def packed(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, their places in sequences of ``limit`` tokens.

    ``pieces`` has doc_id, piece, length (1 to ``limit``) and any other
    columns. It is read three times, so pass a stored table. Sequences are
    gapless from offset 0. Only the histogram, at most one row per length,
    reaches the driver; the plan's size depends on the lengths, not the rows.
    """
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES))
    counts = stored(pieces.groupBy("length", share.alias("_share")).agg(F.count(F.lit(1)).alias("_n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = np.array(plan(histogram, limit) or np.zeros((0, 5)), dtype=np.int64)
    order = np.lexsort((runs[:, 1], runs[:, 0]))
    lengths, ranks, sequences, offsets, _ = runs[order].T
    widest = max(histogram.values(), default=0) + 1
    keys = lengths * widest + ranks

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_share")) - F.col("_n")
    starts = counts.select("length", "_share", before.alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("_share", share).withColumn("_own", own).join(starts, ["length", "_share"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_own") - 1).alias("_rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length * widest + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """The place of every piece of every document in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Start, length and checksum identify a piece's tokens, so the ids
    themselves need not be moved. An empty table gives an empty result.
    """
    pieces = tokenised(docs, tokenizer, limit)
    return packed(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))), limit)
