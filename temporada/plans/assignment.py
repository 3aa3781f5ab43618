"""Giving schools without a seller an active one, close by where possible, without overloading anybody.

Schools of one place are alike, so the plan is made for places and sellers,
which are few: how many schools of a place go to which seller. It reaches the
greatest number of schools with a seller who already works in their place. The
schools then take the planned seats in the order of their rank in the place.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables

#: Stands for a missing place. Places have positive ids.
NO_PLACE = -(1 << 63)
#: Shares into which the schools of a place are dealt before they are ranked.
SHARES = 64

Seats = dict[tuple[int, int], int]


def nearby_seats(schools: dict[int, int], room: dict[int, int], sellers: dict[int, list[int]]) -> Seats:
    """(place, seller): how many schools to assign there, as many in all as there can be.

    ``schools`` counts the schools to assign in each place, ``room`` what each
    seller can still take, ``sellers`` lists those who work in a place. Seats
    are first given out place by place; a place that is left with schools then
    takes over seats of sellers whose other places can go elsewhere.
    """
    seats: Seats = {}
    room, places = dict(room), {}
    for place in sellers:
        for seller in sellers[place]:
            places.setdefault(seller, []).append(place)
    for place in sorted(schools, key=lambda p: (len(sellers.get(p, ())), p)):
        left = schools[place]
        for seller in sorted(sellers.get(place, ()), key=lambda s: (len(places[s]), s)):
            taken = min(left, room[seller])
            if taken:
                seats[place, seller] = taken
                room[seller] -= taken
                left -= taken
        while left:
            came, queue, end = {place: None}, deque([place]), None
            while queue and end is None:  # the shortest chain of places that leads to a seller with room
                here = queue.popleft()
                for seller in sellers.get(here, ()):
                    if (seller, "seller") in came:
                        continue
                    came[seller, "seller"] = here
                    if room[seller]:
                        end = seller
                        break
                    for other in places[seller]:
                        if other not in came and seats.get((other, seller)):
                            came[other] = seller
                            queue.append(other)
            if end is None:
                break
            chain, seller = [], end
            while seller is not None:
                here = came[seller, "seller"]
                chain.append((here, seller))
                seller = came[here]
            moved = min([left, room[end], *[seats[here, after] for (here, _), (_, after) in zip(chain, chain[1:])]])
            for (here, to), (_, after) in zip(chain, [*chain[1:], (None, None)]):
                seats[here, to] = seats.get((here, to), 0) + moved
                if after is not None:
                    seats[here, after] -= moved
            room[end] -= moved
            left -= moved
    return seats


def seller_assignment(t: CrmTables) -> DataFrame:
    """(partner_id, user_id, nearby) for every school whose seller is missing.

    Sellers are active accounts with schools. None gets schools beyond the
    average load, rounded up. ``nearby`` tells whether the seller had a school
    in the same place before. Schools with a seller keep them.
    """
    users = t.users.select(F.col("id").alias("seller"), "active")
    schools = t.partners.select("id", F.coalesce("state_id", F.lit(NO_PLACE)).alias("place"), "user_id")
    schools = schools.join(t.small(users, "users"), schools["user_id"] == users["seller"], "left")
    open_ = checkpointed(schools.where(F.col("seller").isNull()).select("id", "place", F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share")))
    shares = checkpointed(open_.groupBy("place", "share").agg(F.count(F.lit(1)).alias("n")))

    # places and sellers are reference data: their counts are small, however many schools there are
    held = schools.where("active").groupBy("seller", "place").agg(F.count(F.lit(1)).alias("n")).orderBy("place", "seller").collect()
    needed = {r.place: r.n for r in shares.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    load: dict[int, int] = {}
    for r in held:
        load[r.seller] = load.get(r.seller, 0) + r.n
    limit = -(-(sum(needed.values()) + sum(load.values())) // len(load)) if load else 0
    room = {seller: max(0, limit - n) for seller, n in sorted(load.items())}
    near: dict[int, list[int]] = {}
    for r in held:
        if r.place != NO_PLACE:
            near.setdefault(r.place, []).append(r.seller)
    seats = nearby_seats(needed, room, near)
    plan = [(place, seller, n, True) for (place, seller), n in sorted(seats.items()) if n]
    for (_, seller), n in seats.items():
        room[seller] -= n
    free = [(seller, n) for seller, n in sorted(room.items()) if n]
    for place in sorted(needed):
        left = needed[place] - sum(seats.get((place, s), 0) for s in near.get(place, ()))
        while left and free:
            seller, n = free.pop()
            plan.append((place, seller, min(left, n), seller in near.get(place, ())))
            if n > left:
                free.append((seller, n - left))
            left -= min(left, n)

    begin, rows = {}, []
    for place, seller, n, nearby in plan:
        rows.append((place, seller, nearby, begin.get(place, 0), n))
        begin[place] = begin.get(place, 0) + n
    runs = t.spark.createDataFrame(rows, "place long, user_id long, nearby boolean, begin long, n long")
    taken = runs.select("place", "user_id", "nearby", F.explode(F.sequence(F.col("begin"), F.col("begin") + F.col("n") - 1)).alias("rank"))

    before = F.sum("n").over(Window.partitionBy("place").orderBy("share")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("place", "share").orderBy("id")) - 1
    ranked = open_.withColumn("own", own).join(shares.withColumn("before", before), ["place", "share"])
    ranked = ranked.select("id", "place", (F.col("before") + F.col("own")).alias("rank"))
    out = ranked.join(taken, ["place", "rank"], "left")
    return out.select(F.col("id").alias("partner_id"), "user_id", F.coalesce("nearby", F.lit(False)).alias("nearby"))
