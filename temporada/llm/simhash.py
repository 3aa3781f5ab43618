"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

The search follows the generalised pigeonhole principle. The 64 bits are cut
into partitions that hold correlated bits together. If the thresholds of the
partitions add up to ``distance - partitions + 1``, two fingerprints within
``distance`` bits agree within its threshold in at least one partition. Every
fingerprint gets thresholds of its own, found by dynamic programming on the
estimated number of candidates, so it avoids partitions in which it has
common bits. It then probes the values within each threshold. The number of
partitions follows from the same estimate: with many fingerprints, short
partitions no longer tell them apart.

Candidates are verified bit by bit. Values that many fingerprints share would
make a quadratic number of pairs. The fingerprints that meet there are
verified through midpoints instead: two fingerprints are at most two bits
apart exactly if some 64-bit value lies within one bit of both. One value has
at most 65 such neighbours, so that search is exact and linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.llm.components import connected
from temporada.llm.shared import lookup, numbered, pick, stored

#: Numbers of partitions to choose from. Fewer ones take more probes, but tell more fingerprints apart.
PARTITIONS = (3, 2)
#: Cells of the histogram that estimates candidates, for each partition.
CELLS = 1 << 14
#: Values held by more fingerprints than this are verified through midpoints.
BUCKET = 32
BLOCK = 1 << 16
#: Ids that are sent to all tasks, at most (16 MB).
SENT = 2_000_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of a whole text, as an unsigned integer.

    A bit is 1 if more than half of the shingles' XXH64 values have it.
    Fewer words than a shingle make one shingle; a text without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, BLOCK):
        hashes = np.array(
            [digest(b" ".join(tokens[i : i + shingle]), seed) for i in range(start, min(count, start + BLOCK))],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of each document as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return pick(docs, "doc_id", "text").select(F.col("doc_id").cast("long").alias("doc_id"), of("text").alias("fp"))


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlations(distinct: DataFrame) -> np.ndarray:
    """How far each pair of the 64 bits goes together, from 0 to 1, over all fingerprints.

    Each task adds up its 64 x 64 table of common ones, and Spark adds the tables.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, rows = np.zeros((64, 64)), 0
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy()).astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        a, b = np.divmod(np.arange(64 * 64), 64)
        yield pd.DataFrame({"a": a, "b": b, "both": both.ravel(), "n": float(rows)})

    sums = distinct.mapInPandas(count, "a int, b int, both double, n double")
    table = sums.groupBy("a", "b").agg(F.sum("both").alias("both"), F.sum("n").alias("n")).collect()
    both, rows = np.zeros((64, 64)), 1.0
    for r in table:
        both[r.a, r.b], rows = r.both, max(1.0, r.n)
    ones = np.diag(both) / rows
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    return np.abs(both / rows - np.outer(ones, ones)) / np.outer(spread, spread)


def bit_groups(tie: np.ndarray, partitions: int) -> list[list[int]]:
    """The 64 bit positions in ``partitions`` groups of near-equal size, correlated bits (by ``tie``) together."""
    free, groups = set(range(64)), []
    for left in range(partitions, 0, -1):
        group = [min(free, key=lambda i: (-sum(tie[i, j] for j in free if j != i), i))]
        free.remove(group[0])
        for _ in range(-(-(len(free) + 1) // left) - 1):
            best = min(free, key=lambda i: (-tie[i, group].sum(), i))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _values(fps: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of one partition, packed into an integer."""
    bits = _bits(fps)[:, group].astype(np.int64)
    return bits @ (np.int64(1) << np.arange(len(group), dtype=np.int64))


def thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """The cheapest thresholds for each row.

    ``costs[row, partition, t + 1]`` is the expected cost of threshold t; -1
    leaves a partition out. The thresholds of a row add up to
    ``distance - partitions + 1``.
    """
    rows, parts, choices = costs.shape
    total = distance + 1  # the sum of (threshold + 1)
    best = np.full((rows, total + 1), np.inf)
    best[:, 0] = 0
    taken = []
    for p in range(parts):
        options = np.full((rows, total + 1, choices), np.inf)
        for c in range(choices):
            options[:, c:, c] = best[:, : total + 1 - c] + costs[:, p, c, None]
        taken.append(options.argmin(axis=2))
        best = options.min(axis=2)
    left, chosen = np.full(rows, total), np.zeros((rows, parts), dtype=np.int64)
    for p in reversed(range(parts)):
        chosen[:, p] = taken[p][np.arange(rows), left]
        left -= chosen[:, p]
    return chosen - 1


def _flips(width: int, radius: int) -> np.ndarray:
    """Masks that change at most ``radius`` (up to 2) of ``width`` bits."""
    one = np.int64(1) << np.arange(width, dtype=np.int64)
    masks = [np.zeros(1, dtype=np.int64)]
    if radius >= 1:
        masks.append(one)
    if radius >= 2:
        a, b = np.triu_indices(width, 1)
        masks.append(one[a] | one[b])
    return np.concatenate(masks)


def _cell(values: np.ndarray) -> np.ndarray:
    return values & (CELLS - 1)


def _histogram(distinct: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """How many fingerprints fall into each cell of each partition."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros((len(groups), CELLS), dtype=np.int64)
        for batch in batches:
            for p, group in enumerate(groups):
                cells[p] += np.bincount(_cell(_values(batch["fp"].to_numpy(), group)), minlength=CELLS)
        p, c = np.nonzero(cells)
        yield pd.DataFrame({"part": p, "cell": c, "n": cells[p, c]})

    found = distinct.mapInPandas(count, "part int, cell int, n long")
    cells = np.zeros((len(groups), CELLS))
    for r in found.groupBy("part", "cell").agg(F.sum("n").alias("n")).collect():
        cells[r.part, r.cell] = r.n
    return cells


def _costs(values: np.ndarray, width: int, cells: np.ndarray, distance: int) -> np.ndarray:
    """For each value of a partition, the probes and expected candidates at threshold t, in column t + 1."""
    costs, values_in_cell = np.zeros((len(values), distance + 2)), max(1, (1 << width) // CELLS)
    for r in range(distance + 1):
        masks = _flips(width, r)
        costs[:, r + 1] = len(masks) + cells[_cell(values[:, None] ^ masks)].sum(axis=1) / values_in_cell
    return costs


def cheapest(options: list[list[list[int]]], cells: list[np.ndarray], distance: int) -> int:
    """Which grouping of the bits makes the fewest entries and candidates, given the histogram of each."""
    totals = []
    for groups, counts in zip(options, cells):
        if not counts.any():
            return 0
        mean = [np.average(_costs(np.arange(CELLS), len(g), c, distance), axis=0, weights=c) for g, c in zip(groups, counts)]
        chosen = thresholds(np.stack(mean)[None], distance)[0]
        totals.append(len(groups) + sum(m[t + 1] for m, t in zip(mean, chosen)))
    return int(np.argmin(totals))


def _entries(distinct: DataFrame, groups: list[list[int]], cells: np.ndarray, distance: int) -> DataFrame:
    """(part, value, fp, indexed): each fingerprint under its own values and those it probes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        radii = range(distance + 1)
        masks = [[_flips(len(g), r) for r in radii] for g in groups]
        for batch in batches:
            for start in range(0, len(batch), 4096):
                fps = batch["fp"].to_numpy()[start : start + 4096]
                values = [_values(fps, g) for g in groups]
                costs = np.stack([_costs(own, len(g), c, distance) for own, g, c in zip(values, groups, cells)], axis=1)
                chosen = thresholds(costs, distance)
                for p, own in enumerate(values):
                    yield pd.DataFrame({"part": p, "value": own, "fp": fps, "indexed": True})
                    for r in radii:
                        at = chosen[:, p] == r
                        if at.any():
                            probed = own[at][:, None] ^ masks[p][r]
                            yield pd.DataFrame({"part": p, "value": probed.ravel(), "fp": np.repeat(fps[at], probed.shape[1]), "indexed": False})

    return distinct.mapInPandas(run, "part int, value long, fp long, indexed boolean")


def near_pairs(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b): links that join all fingerprints at most ``distance`` (0 to 2) bits apart.

    Each link is within the distance, and fingerprints within it are always
    connected through links. ``distinct`` has each fingerprint once.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the distance must be 0, 1 or 2 bits")
    tie = correlations(distinct)
    options = [bit_groups(tie, n) for n in PARTITIONS]
    counted = _histogram(distinct, [g for groups in options for g in groups])
    cells = np.split(counted, np.cumsum(PARTITIONS)[:-1])
    best = cheapest(options, cells, distance)
    entries = stored(_entries(distinct, options[best], cells[best], distance))
    buckets = entries.groupBy("part", "value").agg(
        F.count(F.lit(1)).alias("met"), F.min("fp").alias("least"), F.max("fp").alias("most")
    )
    buckets = stored(buckets.where("least < most").select("part", "value", "met"))
    small = buckets.where(F.col("met") <= 2 * BUCKET).select("part", "value")
    large = buckets.where(F.col("met") > 2 * BUCKET).select("part", "value")

    here = entries.join(small, ["part", "value"])
    index = here.where("indexed").select("part", "value", F.col("fp").alias("b"))
    probes = here.where("not indexed").select("part", "value", F.col("fp").alias("a"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = probes.join(index, ["part", "value"]).where((F.col("a") != F.col("b")) & (apart <= distance))
    return pairs.select("a", "b").unionByName(_through_midpoints(_holders(entries, large), distance)).distinct()


def _holders(entries: DataFrame, large: DataFrame) -> DataFrame:
    """The distinct fingerprints that hold or probe one of the ``large`` values."""
    salted = entries.withColumn("salt", F.pmod(F.xxhash64("fp"), F.lit(16)).cast("int"))
    values = large.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15))))
    return salted.join(values, ["part", "value", "salt"], "left_semi").select("fp").distinct()


def _through_midpoints(fps: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between fingerprints that share a value within one bit of each."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    middle = fps.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    met = middle.groupBy("middle").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    if distance == 2:
        star = met.select(F.array_min("fps").alias("b"), F.explode("fps").alias("a"))
    else:  # only the value itself is near enough
        star = met.where(F.array_contains("fps", F.col("middle"))).select(F.col("middle").alias("b"), F.explode("fps").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return star.where((F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents linked by near fingerprints.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits. component_id is the smallest doc_id that links reach,
    the document itself included. Equal texts are reduced to one fingerprint
    before the search. Documents without words, null texts among them, all
    have fingerprint 0 and are linked like any others. A null doc_id is never
    the smallest one, so component_id is null only if the whole group has no
    ids. An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected(near_pairs(distinct.select("fp"), distance))
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    of_print = stored(lookup(labelled, smallest, "label", "fp").select("fp", "component_id"))
    return lookup(prints, of_print, "fp", "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs``, with all their columns, of one document of each group: that with the smallest doc_id.

    Of repeated rows with the same doc_id, one stays. Rows without a doc_id
    can't be told apart, so they all stay.
    """
    groups = stored(near_duplicates(docs, shingle, distance).select("doc_id", "component_id"))
    out = stored(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = numbered(docs)
    doc_id = F.col(f"_{docs.columns.index('doc_id')}")
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    if not repeated.isEmpty():
        again = _only(kept, doc_id, repeated, "left_semi").dropDuplicates([f"_{docs.columns.index('doc_id')}"])
        kept = _only(kept, doc_id, repeated, "left_anti").unionAll(again)
    return _only(kept, doc_id, out, "left_anti").toDF(*docs.columns)


def _only(rows: DataFrame, doc_id: Column, ids: DataFrame, how: str) -> DataFrame:
    """The ``rows`` whose id is (left_semi) or is not (left_anti) among ``ids``.

    The rows stay where they are if the ids are few enough to be sent to all
    tasks; if not, they are shuffled once, those without an id to all tasks alike.
    """
    if ids.count() <= SENT:
        return rows.join(F.broadcast(ids), doc_id == ids["doc_id"], how)
    spread = F.when(doc_id.isNull(), F.xxhash64(*rows.columns)).otherwise(F.lit(0))
    ids = ids.withColumn("spread", F.lit(0).cast("long"))
    return rows.join(ids.hint("merge"), (doc_id == ids["doc_id"]) & (spread == ids["spread"]), how)
