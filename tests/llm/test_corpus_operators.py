"""Near duplicates, mixing, neighbours, packing and archives against brute force and round trips."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from temporada.llm import jobs, mixing, neighbours, packing, simhash, warc
from temporada.llm.components import connected
from temporada.llm.shared import shared_folder

DOCS = "doc_id long, text string, source string, FP string, size string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(rows)], DOCS)


def smallest_linked(prints: dict[int, int], near) -> dict[int, int]:
    """The smallest id that links reach, by brute force."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if near(prints[a], prints[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(1)
    base = [" ".join(pick.choice("abcdefgh") * 3 + str(pick.randrange(60)) for _ in range(300)) for _ in range(8)]
    texts = [None, "", "two words", "TWO words", *base, *base[:3]]
    for t in base:
        for _ in range(5):
            some = t.split()
            some[pick.randrange(300)] = "new"
            texts.append(" ".join(some))
    docs = documents(spark, [(t, "s") for t in texts])
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    expected = smallest_linked(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == expected
    left = simhash.without_near_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("distance", "partitions"), [(0, (3, 2)), (1, (3, 2)), (2, (3, 2)), (1, (2,)), (2, (2,))])
def test_crowded_values_lose_no_link(spark, monkeypatch, distance, partitions):
    monkeypatch.setattr(simhash, "PARTITIONS", partitions)
    pick = random.Random(2)
    found = {pick.getrandbits(63)}
    while len(found) < 400:  # most fingerprints share most of their bits
        found.add(pick.choice(sorted(found)) ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)))
    prints = {p: p for p in found}
    links = simhash.near_pairs(spark.createDataFrame([(p,) for p in found], "fp long"), distance)
    group = {r.node: r.label for r in connected(links).collect()}
    parent = smallest_linked(prints, lambda a, b: (a ^ b).bit_count() <= distance)
    assert {p: group.get(p, p) for p in found} == parent


def test_more_fingerprints_take_longer_partitions():
    options = [simhash.bit_groups(np.eye(64), n) for n in (3, 2)]
    even = lambda n: [np.full((len(groups), simhash.CELLS), n / simhash.CELLS) for groups in options]
    assert [simhash.cheapest(options, even(n), 2) for n in (0, 10**5, 10**7, 10**8, 10**10)] == [0, 0, 0, 1, 1]


def test_thresholds_are_the_cheapest_that_suffice():
    costs = np.random.default_rng(3).random((50, 3, 4)) * [0, 1, 5, 9]
    for cost, chosen in zip(costs, simhash.thresholds(costs, 2)):
        options = [(a, b, c) for a in range(4) for b in range(4) for c in range(4) if a + b + c == 3]
        assert chosen.sum() == 0
        assert sum(cost[p, t + 1] for p, t in enumerate(chosen)) == pytest.approx(min(sum(cost[p, t] for p, t in enumerate(o)) for o in options))


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.label for r in connected(links).collect()} == {0, 100}


def test_mixture_meets_its_targets(spark):
    sizes = random.Random(4)
    rows = [("w " * sizes.randrange(1, 60), f"s{i % 4}") for i in range(900)] + [("w " * 9, None), (None, "s0"), ("", "s5")]
    rows += [("w " * 20, "hot")] * 600
    docs = documents(spark, rows)
    found = mixing.mixture_plan(docs).collect()
    again = mixing.mixture_plan(docs.repartition(3)).collect()
    assert sorted(found) == sorted(again)
    total = sum(len((t or "").split()) for t, _ in rows)
    sources = {}
    for r in found:
        assert r.size == len((rows[r.doc_id][0] or "").split())
        assert 0 <= r.taken <= 2 * r.size
        own = sources.setdefault(rows[r.doc_id][1], [r.source_size, r.target, 0])
        own[2] += r.taken
    assert sum(t for _, t, _ in sources.values()) == pytest.approx(1.5 * total)
    names = sorted(s for s in sources if s is not None) + [None]
    level = max(sources[n][1] / (3, 1, 2)[i % 3] for i, n in enumerate(names))
    for i, n in enumerate(names):
        size, target, taken = sources[n]
        assert target == pytest.approx(min(2 * size, level * (3, 1, 2)[i % 3]))
        assert abs(taken - target) <= 20
    copies = mixing.mixture(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r.repeats for r in found)
    assert mixing.mixture_plan(docs.limit(0)).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    x = np.random.default_rng(5).normal(size=(3000, 16))
    x[100:200] = x[100]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 3]
    table = spark.createDataFrame(rows + [(10_000 + 20 * i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.neighbours(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, near in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -np.round(scores, 9)))[:20]
        hits += len({i for i, _ in near} & set(best.tolist()))
        assert [s for _, s in near] == pytest.approx([scores[i] for i, _ in near])
        assert near == sorted(near, key=lambda n: (-n[1], n[0])) and len(near) == 20
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.neighbours(table.where("vec_id < 5")).count() == 4
    assert neighbours.neighbours(table.limit(0)).count() == 0


def test_much_longer_vectors_are_found(spark):
    random_numbers = np.random.default_rng(6)
    x = random_numbers.normal(size=(3000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[random_numbers.random(3000) < 0.05] *= 20
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    hits = 0
    for r in neighbours.neighbours(table).groupBy("query_id").agg(F.collect_list("vec_id").alias("near")).collect():
        scores = x @ x[r.query_id]
        scores[r.query_id] = -np.inf
        hits += len({*r.near} & {*np.argsort(-scores)[:20].tolist()})
    assert hits >= 0.9 * 20 * 150


def test_encoder_gives_the_tokenizers_ids():
    path = jobs.tokenizer_file()
    encoder, tokenizer = packing.Encoder(path), Tokenizer.from_file(path)
    for text in ("", "  two  blanks \n\n", "don't <|endoftext|> stop", "émile zola 123 ###", "\x1c\u0085 x"):
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(spark):
    docs = documents(spark, [("word " * (i % 50), "s") for i in range(300)] + [(None, "s"), ("word " * 500, "s")])
    rows = packing.packed_documents(docs, jobs.tokenizer_file(), limit=64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    last = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 301)
    assert [p[2] for p in last[1:]] == [64] * (len(last) - 1)
    assert packing.packed_documents(docs.limit(0), jobs.tokenizer_file()).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\nb", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é WARC/1.1\r\n\r\n"), (-6, "u", "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(table, shared_folder(spark), "2026-01-01T00:00:00Z").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), -6: ("response", None),
    }
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), warc.digest(data))
    assert warc.archived_pages(table.limit(0), shared_folder(spark), "2026-01-01T00:00:00Z").count() == 0


@pytest.mark.parametrize("compressed", [True, False])
def test_damaged_archives_are_salvaged(compressed):
    # deliberately corrupted bytes
    records = [warc.record(i, "u", os.urandom(200), None, "2026-01-01T00:00:00Z") for i in range(6)]
    parts = [gzip.compress(r) if compressed else r for r in records]
    hurt = bytearray(parts[2])
    hurt[len(hurt) // 2] ^= 255
    data = parts[0] + b"junk" + parts[1] + bytes(hurt) + parts[3] + parts[4] + parts[5][:-30]
    found = list(warc.salvage(data))
    sound = [x.headers["warc-record-id"] for x in found if not x.gap]
    assert sound == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    gaps = [(x.offset, x.length) for x in found if x.gap]
    start = len(parts[0]) + 4 + len(parts[1])
    assert gaps == [(len(parts[0]), 4), (start, len(hurt)), (len(data) - len(parts[5]) + 30, len(parts[5]) - 30)]
    assert sum(x.length for x in found) == len(data)


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("damage", ["record", "compression", "end"])
def test_sound_records_of_a_damaged_member_are_kept(level, damage):
    # deliberately corrupted bytes
    records = [warc.record(i, "u", os.urandom(20_000), None, "2026-01-01T00:00:00Z") for i in range(6)]
    after = gzip.compress(warc.record(6, "u", b"x", None, "2026-01-01T00:00:00Z"))
    if damage == "record":
        records[2] = records[2].replace(b"Content-Length", b"Content-Width")
    member = gzip.compress(b"".join(records), level)
    if damage == "compression":
        member = member[:70_000] + b"\xff" * 2000 + member[72_000:]
    if damage == "end":
        member, after = member[:70_000], b""
    found = list(warc.salvage(member + after))
    sound = [int(x.headers["warc-record-id"][10:-1]) for x in found if not x.gap]
    assert len(sound) == len({*sound})
    if damage == "record":
        assert sound == [0, 1, 3, 4, 5, 6]
        assert [(x.offset, x.length) for x in found if x.gap] == [(0, len(member))]
    else:
        assert sound[:3] == [0, 1, 2] and 3 not in sound and (6 in sound) == (damage == "compression")
        assert [x.offset for x in found if x.gap] == [0]


def test_clustered_vectors_are_searched_in_few_cells():
    draw = np.random.default_rng(8)
    half, shares = 8, []
    for noise in (0.05, 5.0):
        x = draw.normal(size=(60, 16))[draw.integers(0, 60, 4000)] + noise * draw.normal(size=(4000, 16))
        longest = tuple((part**2).sum(axis=1).max() for part in (x[:, :half], x[:, half:]))
        centres = tuple(neighbours.fit_centroids(neighbours.level(p, n), 32) for p, n in zip((x[:, :half], x[:, half:]), longest))
        shares.append(neighbours.needed_share(x, half, longest, centres, 20))
    assert shares[0] < 0.2 < shares[1]
