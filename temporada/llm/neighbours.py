"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves and each half is quantised by its own centroids.
A pair of centroids names a cell. A query visits cells in the order of the
summed distance of its halves to the two centroids, found with a heap, until
the cells hold the wanted share of all vectors. The vectors in the visited
cells are ranked by their exact inner product.

The share is measured: queries from a sample are answered exactly within the
sample, and the cells of their true neighbours show how far a query must go.
Clustered vectors need little, evenly spread ones much. Queries that start
in the same cells are compared together, so a block of vectors goes only to
the groups that visit it.

So that the distance follows the inner product, each half has one coordinate
more, which makes all stored halves equally long and is 0 in queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.llm.shared import pick, stored

#: Vectors the centroids are fitted to, at most.
TRAINING_ROWS = 20_000
#: Centroids of each half, at least and at most. In between they grow with the fourth root of the number of vectors.
CENTROIDS = (32, 128)
#: Share of the sample's true neighbours that lie in the visited cells.
RECALL = 0.97
#: Queries that measure how many cells must be visited.
TRIALS = 400
#: Vectors and queries compared at once.
BLOCK, QUERIES = 8192, 512


def fit_centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced rows; fewer distinct rows give fewer centroids."""
    x = np.unique(x, axis=0)
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)]
    for _ in range(rounds):
        near = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        held = np.bincount(near, minlength=len(centres))
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less what is equal for all centres."""
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each row."""
    return distances(x, centres).argmin(axis=1)


def level(x: np.ndarray, longest: float) -> np.ndarray:
    """``x`` with one coordinate more, which gives every row the squared length ``longest``."""
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))])


def visit(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> np.ndarray:
    """Flags of the cells visited, by summed distance, until they hold ``wanted`` vectors.

    A heap keeps the border of the pairs seen so far: behind a pair come its
    neighbours with the next centroid in either half.
    """
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    visited = np.zeros(held.shape, dtype=bool)
    heap, known, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        visited[a[i], b[j]] = True
        found += held[a[i], b[j]]
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in known:
                known.add((i, j))
                heapq.heappush(heap, (first[a[i]] + second[b[j]], i, j))
    return visited.ravel()


def needed_share(x: np.ndarray, half: int, longest: tuple[float, float], centres: tuple[np.ndarray, np.ndarray], keep: int) -> float:
    """The share of all vectors a query's cells must hold, so that they hold RECALL of the true neighbours.

    It is measured on evenly spaced rows of the sample ``x``, compared with the whole sample.
    """
    first, second = centres
    cells = nearest(level(x[:, :half], longest[0]), first) * len(second) + nearest(level(x[:, half:], longest[1]), second)
    held = np.bincount(cells, minlength=len(first) * len(second))
    shares = []
    for i in np.unique(np.linspace(0, len(x) - 1, TRIALS).astype(int)):
        scores = x @ x[i]
        scores[i] = -np.inf
        true = np.argsort(-scores, kind="stable")[: min(keep, len(x) - 1)]
        d1, d2 = distances(np.append(x[i, :half], 0)[None], first)[0], distances(np.append(x[i, half:], 0)[None], second)[0]
        order = np.add.outer(d1, d2).ravel().argsort(kind="stable")
        seen = np.empty(len(order))
        seen[order] = held[order].cumsum() / len(x)
        shares.append(seen[cells[true]])
    return float(np.quantile(np.concatenate(shares), RECALL)) if len(x) > 1 else 1.0


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best(scores: np.ndarray, keep: int) -> np.ndarray:
    """Which columns may be among the ``keep`` best of their row, near ties included."""
    if scores.shape[1] <= keep:
        return np.isfinite(scores)
    least = np.partition(scores, -keep, axis=1)[:, -keep]
    return np.isfinite(scores) & (scores >= np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), -np.inf)[:, None])


def _compare(entries: pd.DataFrame, queries: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The best entries of one block for each query that visits their cells."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    if entries.empty or queries.empty:
        return empty
    entries = entries.sort_values(["cell", "vec_id"])
    x, cells, ids = _matrix(entries["vector"]), entries["cell"].to_numpy(), entries["vec_id"].to_numpy()
    parts = []
    for start in range(0, len(queries), QUERIES):
        some = queries.iloc[start : start + QUERIES]
        q, query_ids = _matrix(some["vector"]), some["query_id"].to_numpy()
        visited = np.unpackbits(np.stack([np.frombuffer(v, np.uint8) for v in some["visited"]]), axis=1).astype(bool)
        scores = np.full((len(q), len(x)), -np.inf)
        for cell in np.unique(cells):
            left, right = np.searchsorted(cells, (cell, cell + 1))
            rows = np.flatnonzero(visited[:, cell])
            scores[rows, left:right] = q[rows] @ x[left:right].T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        row, column = np.nonzero(best(scores, keep))
        exact = np.concatenate([(q[row[i : i + 65536]] * x[column[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536)] or [np.zeros(0)])
        found = pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": exact})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        parts.append(found.groupby("query_id").head(keep))
    return pd.concat(parts) if parts else empty


def sound(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of the usable rows.

    Left out are vectors that are null, zero, or hold null or non-finite
    components, those not as long as most others, and rows without an id.
    """
    rows = pick(vectors, id_column, vector_column).toDF("vec_id", "vector").withColumn("vector", F.col("vector").cast("array<double>"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size.size if size else 0))


def blocks_of(held: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each cell its first block and the number of blocks it is spread over.

    Small cells share a block; a cell with more than ``size`` vectors gets blocks of its own.
    """
    first, parts = np.zeros(len(held), dtype=np.int64), np.ones(len(held), dtype=np.int64)
    block, room = 0, size
    for cell, count in enumerate(held):
        if count > room and room < size:
            block, room = block + 1, size
        first[cell], parts[cell] = block, max(1, -(-count // size))
        if count > size:
            block, room = block + parts[cell], size
        else:
            room -= count
    return first, parts


def _longs(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<long>")


def neighbours(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: int = 20,
    every: int = 20,
    visited: float | None = None,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``keep`` nearest vectors found for each query.

    Queries are the rows whose id is divisible by ``every``; their own row is
    no candidate. Nearness is the inner product in double precision, ties go
    to the smaller id. Unusable vectors (see ``sound``) take no part, and with
    too few candidates all are returned. ``visited`` is the share of all
    vectors that a query's cells hold at least, and so sets the recall; by
    default it is measured on a sample.

    Of equal vectors, only the ``keep`` + 1 with the smallest ids can be among
    anyone's nearest, so the others are not compared.
    """
    rows = stored(sound(vectors, id_column, vector_column))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = stored(rows.withColumn("copy", copy).where(F.col("copy") <= keep + 1).drop("copy"))
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("vector").toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _matrix(sample["vector"])
    half = (x.shape[1] + 1) // 2
    squares = lambda start: F.aggregate(F.slice("vector", start, half), F.lit(0.0), lambda total, v: total + v * v)
    longest = entries.agg(F.max(squares(1)), F.max(squares(half + 1))).first()
    count = int(np.clip(2 * entries.count() ** 0.25, *CENTROIDS))
    first, second = fit_centroids(level(x[:, :half], longest[0]), count), fit_centroids(level(x[:, half:], longest[1]), count)
    share = needed_share(x, half, longest, (first, second), keep) if visited is None else visited

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                a, b = level(x[:, :half], longest[0]), level(x[:, half:], longest[1])
                yield batch.assign(cell=nearest(a, first) * len(second) + nearest(b, second))

    indexed = stored(entries.mapInPandas(assign, "vec_id long, vector array<double>, cell int"))
    held = np.zeros(len(first) * len(second), dtype=np.int64)
    for r in indexed.groupBy("cell").count().collect():
        held[r.cell] = r["count"]
    start, parts = blocks_of(held, BLOCK)
    wanted = max(int(np.ceil(share * held.sum())), min(int(held.sum()), 50 * (keep + 1)))
    queries = rows.where(F.pmod("vec_id", F.lit(every)) == 0)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                zero = np.zeros(len(x))
                d1, d2 = distances(np.column_stack([x[:, :half], zero]), first), distances(np.column_stack([x[:, half:], zero]), second)
                cells = [visit(a, b, held.reshape(len(first), -1), wanted) for a, b in zip(d1, d2)]
                needed = [np.unique(np.concatenate([np.arange(start[c], start[c] + parts[c]) for c in np.flatnonzero(v & (held > 0))])) for v in cells]
                home = d1.argmin(axis=1) * len(second) + d2.argmin(axis=1)
                flags = [np.packbits(v).tobytes() for v in cells]
                yield pd.DataFrame({"query_id": batch["vec_id"], "vector": batch["vector"], "visited": flags, "blocks": needed, "home": home})

    asked = stored(queries.mapInPandas(plan, "query_id long, vector array<double>, visited binary, blocks array<long>, home int"))
    asking = np.zeros(len(held), dtype=np.int64)
    for r in asked.groupBy("home").count().collect():
        asking[r.home] = r["count"]
    spread = lambda cell, id_, first_, parts_: F.get(_longs(first_), cell) + F.pmod(F.xxhash64(id_), F.get(_longs(parts_), cell))
    asked = asked.withColumn("part", spread(F.col("home"), "query_id", *blocks_of(asking, 4 * QUERIES)))
    # a row for each block and each group of queries that visits it
    wanted_by = asked.select(F.col("part").alias("group"), F.explode("blocks").alias("block")).distinct()
    asked = asked.withColumn("block", F.explode("blocks")).drop("blocks", "home")
    offered = indexed.withColumn("block", spread(F.col("cell"), "vec_id", start, parts)).join(wanted_by, "block")
    near = (
        offered.groupBy("block", "group")
        .cogroup(asked.groupBy("block", "part"))
        .applyInPandas(lambda e, q: _compare(e, q, keep), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= keep).select("query_id", "rank", "vec_id", "score")
