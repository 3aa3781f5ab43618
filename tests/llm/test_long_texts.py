"""Archives, pages and notices whose damage or repetition once took time that grew with the square of their length."""

from __future__ import annotations

import gzip
import random
import time

import pytest
from pyspark.sql import functions as F

from temporada.llm import licenses, urls, warc

DATE = "2024-01-01T00:00:00Z"


def test_damaged_headers_are_left_at_their_first_bad_line():
    sound = warc.record(1, "http://a.example/", b"kept", None, DATE)
    data = b"WARC/1.1\r\nWARC-Type: response\r\n" * 60_000 + sound  # damage made up for the test
    start = time.monotonic()
    found = [x for x in warc.salvage(data) if not x.gap]
    assert [x.payload for x in found] == [b"kept"]
    assert time.monotonic() - start < 20


def test_archives_are_bounded_by_bytes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "PER_ARCHIVE", 8)
    draw = random.Random(1)
    sizes = [draw.choice((0, 10, 500, 3000)) for _ in range(120)]
    pages = [(i, "u", draw.randbytes(n).hex()) for i, n in enumerate(sizes)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch_dir}/warc", DATE, row_bytes=1000)
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/warc").select("length").collect()
    assert len(files) > 5
    assert max(f.length for f in files) < 8 * 1000 + 6000
    read = warc.read_archives(spark, f"{scratch_dir}/warc").where("gap is null and record_type = 'response'")
    assert {bytes(r.payload).decode() for r in read.select("payload").collect()} == {html for *_, html in pages}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>one</p> two <script>three</script ><b\nid='x'>four", "one two four"),
        ("one <script> two", "one"),
        ("one <b two", "one"),
        ("1 < 2 and <i>3</i>", "1 < 2 and 3"),
        ("kept" + "<script" * 200_000, "kept"),
        ("kept" + "<b" * 200_000, "kept"),
    ],
)
def test_visible_text(spark, html, text):
    row = spark.createDataFrame([(html,)], "html string").select(urls.visible("html")).first()
    assert row[0].split() == text.split()


def test_overlapping_notices_are_settled_as_if_ranked_at_once(spark):
    draw = random.Random(5)
    rows = []
    for i in range(60):
        found = set()
        for _ in range(draw.choice((0, 1, 5, 40))):
            start = draw.randint(0, 60)
            found.add((draw.choice((0.8, 0.9, 1.0)), draw.choice("abcdefgh"), -start, start, start + draw.randint(0, 8)))
        rows.append((i, sorted(found, key=str)))
    passage = "array<struct<similarity:double,licence:string,back:int,start:int,end:int>>"
    df = spark.createDataFrame(rows, f"i int, found {passage}")
    for r in df.select("i", licenses._names(F.col("found")).alias("names")).collect():
        kept = []
        for p in sorted(rows[r.i][1], reverse=True):
            if not any(p[3] <= q[4] and q[3] <= p[4] for q in kept):
                kept.append(p)
        assert sorted(r.names) == sorted({p[1] for p in kept})


def test_many_notices_in_one_text(spark):
    one = "Released under the MIT License. Licensed under CC BY 4.0. "
    took = []
    for count in (2000, 2000, 8000):
        df = spark.createDataFrame([(1, one * count)], "doc_id long, text string")
        start = time.monotonic()
        assert licenses.licences(df).first().licences == ["CC-BY-4.0", "MIT"]
        took.append(time.monotonic() - start)
    assert took[2] < 10 * took[1]
