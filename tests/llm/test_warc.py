"""Archives of pages made up for the test, read back and compared."""

import base64
import gzip
import hashlib
import os

from starstream.llm.warc import read_archives, with_shards, write_archives

PAGES = [(5, "http://a.example/x y\né", "<p>é</p>", 0), (3, "http://b.example/", "<p>é</p>", 0), (9, None, None, 0), (4, "u", "", 0),
         (-7, "u", "a\r\n\r\nb: WARC/1.1\r\n", 0), (40_000, "v", "long " * 200_000, 0), (None, "w", "no id", 0)]
PAGES += [(i, f"http://c.example/{i}", f"page {i % 150} " * 30, 0) for i in range(100, 400)]


def written(spark, folder, pages, **limits):
    manifest = write_archives(pages, folder, **limits)
    names = [r.file for r in manifest.collect()]
    content = {}
    for name in names:
        with open(os.path.join(folder, name), "rb") as file:
            content[name] = file.read()
    return manifest, content


def test_round_trip_and_equal_reruns(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, shard int")
    limits = {"shard_bytes": 20_000, "file_bytes": 3_000}
    manifest, content = written(spark, f"{scratch}/a", pages, **limits)
    again = written(spark, f"{scratch}/b", pages.repartition(5), **limits)[1]
    assert content == again and len(content) > 4
    assert set(content) == {f for f in os.listdir(f"{scratch}/a") if f.endswith(".gz") and f[0] != "."}
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for data in content.values())
    first = {}
    for page, _, html, _ in sorted(PAGES, key=lambda p: (p[0] is None, p[0] or 0)):
        first.setdefault(html or "", page)
    rows = read_archives(manifest, f"{scratch}/a").collect()
    assert len(rows) == len(PAGES)
    got = {r.page_id: r for r in rows}
    for page, _, html, _ in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers = first[html or ""] if first[html or ""] != page else None
        assert got[page][2:] == (len(payload), digest, "revisit" if refers is not None else "response", refers)


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    manifest = write_archives(pages, f"{scratch}/none")
    assert manifest.count() == 0 and read_archives(manifest, f"{scratch}/none").count() == 0


def test_sparse_and_clustered_ids_are_spread_over_shards(spark):
    ids = [*range(1000), *range(10**12, 10**12 + 1000), 2**63 - 1, -2**63, None]
    pages = spark.createDataFrame([(i, b"x" * 100) for i in ids], "page_id long, payload binary")
    sharded, shards = with_shards(pages, 5_000)
    rows = sharded.select("page_id", "shard").collect()
    assert len(rows) == len(ids) and {r.shard for r in rows} == set(range(shards))
    counts = [sum(r.shard == n for r in rows) for n in range(shards)]
    assert max(counts) <= 100 and shards >= 30
    ordered = sorted((r.page_id, r.shard) for r in rows if r.page_id is not None)
    assert [n for _, n in ordered] == sorted(n for _, n in ordered)
