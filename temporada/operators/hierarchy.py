"""Walking the geographic adjacency list (regions, cities and communes in one table).

``ancestor_names`` climbs a fixed number of parent links, the way the
dashboards find a school's region: the commune's parent is a city and the
city's parent a region. ``root_ancestors`` follows parent links to the top
instead, in steps that double, and detects cycles.

Both work on the ``geo`` reference table only and hand a result of at most
one row per place to the caller, which broadcasts it when the table is
proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.sources.checkpoints import checkpointed


def ancestor_names(geo: DataFrame, hops: int = 2) -> DataFrame:
    """(geo_id, ancestor_name): the name exactly ``hops`` parent links above each place.

    A NULL or dangling parent on the way gives a NULL name. One row per
    ``geo`` row, since ids are unique.
    """
    links = geo.select(F.col("id").alias("_to"), F.col("parent_id").alias("_up"), "name")
    walk = geo.select(F.col("id").alias("geo_id"), F.col("id").alias("_at"))
    for _ in range(hops):
        walk = walk.join(links, walk["_at"] == links["_to"], "left").select(
            "geo_id", F.col("_up").alias("_at")
        )
    named = geo.select(F.col("id").alias("_to"), F.col("name").alias("ancestor_name"))
    return walk.join(named, walk["_at"] == named["_to"], "left").select("geo_id", "ancestor_name")


def root_ancestors(geo: DataFrame) -> DataFrame:
    """(id, root_id, depth): the topmost existing ancestor of every place.

    Parent links are followed until a node whose parent is NULL or names no
    existing place; that node is the root and ``depth`` the number of links
    followed. A place whose chain revisits a node gets NULL root and depth.

    Every place points to one of its ancestors, at first its parent. In each
    round it takes over the pointer of the place it points to, so the distance
    doubles and a chain of n places needs about log2(n) rounds. If a round
    brings no further place to its root, the places left lead into cycles.
    """
    nodes = geo.select(F.col("id").alias("_exists"))
    up = F.col("_exists")
    jumps = checkpointed(
        geo.join(nodes, geo["parent_id"] == nodes["_exists"], "left").select(
            "id",
            F.coalesce(up, "id").alias("at"),
            F.when(up.isNull(), 0).otherwise(1).cast("long").alias("hops"),
            up.isNull().alias("rooted"),
        )
    )
    left = jumps.where("not rooted").count()
    while left:
        ahead = jumps.select(
            F.col("id").alias("_from"),
            F.col("at").alias("_at"),
            F.col("hops").alias("_hops"),
            F.col("rooted").alias("_rooted"),
        )
        moved = jumps.where("not rooted").join(ahead, F.col("at") == F.col("_from"))
        moved = moved.select(
            "id", F.col("_at").alias("at"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_rooted").alias("rooted")
        )
        jumps = checkpointed(jumps.where("rooted").unionByName(moved))
        before, left = left, jumps.where("not rooted").count()
        if left == before:
            break
    return jumps.select(
        "id",
        F.when(F.col("rooted"), F.col("at")).alias("root_id"),
        F.when(F.col("rooted"), F.col("hops").cast("int")).alias("depth"),
    )
