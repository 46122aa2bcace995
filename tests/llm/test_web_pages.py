"""The url filter and the WARC archives."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import storage, url_filter, warc
from skyledger.llm.bloom_cascade import Cascade
from skyledger.llm.url_filter import Rule

RULES = [Rule(True, "com", "/"), Rule(False, "shop.com", "/en/"), Rule(False, "net", "/es/"), Rule(True, "a.net", "/es/x")]
PAGES = "html string, url string, page_id bigint, shard int, allowed int"


def parts(url: str | None) -> tuple[str, str]:
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def test_verdicts_equal_a_plain_lookup(spark):
    dice = random.Random(2)
    hosts = ["a.net", "B.net", "x.a.net", "shop.com", "myshop.com", "m.shop.com", "c.org", "net", "ÄB.net"]
    urls = [f"http://{dice.choice(hosts)}{dice.choice(['/es/1', '/es/x', '/en/2', '', '?q=/es/', '#a', '/EN/'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "x://y://z/es/", "http://a.net\n/es/"]
    found = []
    for url in urls:
        host, path = parts(url)
        fitting = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        found.append((host, path, max(fitting, key=lambda r: len(r.host + r.path)) if fitting else None))
    pages, blocked = Counter(h for h, _, _ in found), Counter(h for h, _, r in found if r and not r.allow)
    expected = [(k, h, p, r and r.host + r.path,
                 ("allow" if r.allow else "block") if r else "block" if blocked[h] >= 0.3 * pages[h] else "allow")
                for k, (h, p, r) in enumerate(found)]
    table = spark.createDataFrame([("", url, k, 1, 2) for k, url in enumerate(urls)], PAGES).repartition(3)
    for shard_hosts, copy_pages in ((100, 1000), (2, 7)):
        found = url_filter.judge(table.union(table), RULES, shard_hosts, copy_pages)
        assert sorted(tuple(r) for r in found.collect()) == sorted(2 * expected, key=lambda row: row[0])
    assert url_filter.judge(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_cascades_are_exact_for_their_universe():
    dice = np.random.default_rng(1)
    for listed, others in ((0, 50), (50, 0), (1, 5000), (3000, 4000), (4000, 100)):
        keys = dice.integers(0, 1 << 63, (listed + others, 2), np.uint64)
        cascade = Cascade.from_bytes(Cascade.of(keys[:listed], keys[listed:]).to_bytes())
        assert cascade.lists(keys).tolist() == [True] * listed + [False] * others


def test_a_key_cannot_be_listed_and_not_listed():
    keys = np.array([[1, 2]], np.uint64)
    with pytest.raises(ValueError, match="both listed"):
        Cascade.of(keys, keys)


def test_archives_hold_every_page_and_do_not_vary(spark):
    contents = ["x" * 10, None, "é" * 500, "y"]
    long = "many words " * 300_000
    rows = [(contents[k % 4] if k % 5 else str(k), f"http://a/ü\r\n{k}", k, 1, 2) for k in range(-40, 300)]
    rows += [("x" * 10, None, None, 1, 2), rows[7], (long, "http://a/long", 400, 1, 2)]
    first: dict[str, int] = {}
    for html, _, page_id, *_ in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for html, _, page_id, *_ in rows:
        data, source = (html or "").encode(), first[html or ""]
        again = page_id is not None and page_id != source and len(data) >= 1
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if again else "response", source if again else None))
    digests = []
    for partitions in (2, 5):
        folder = storage.new_folder(spark, "test-archives")
        warc.write(spark.createDataFrame(rows, PAGES).repartition(partitions), folder, least_bytes=1, file_bytes=2000,
                   shard_bytes=60_000)
        found = warc.read(spark, folder).drop("url").collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
        files, path = storage.opened(folder)
        names = [r["file"] for r in spark.read.json(f"{folder}/manifest").collect()]
        digests.append({name: hashlib.sha1(files.open_input_stream(f"{path}/{name}", compression=None).read()).digest()
                        for name in names})
        storage.remove(folder)
    assert digests[0] == digests[1]
    assert len(digests[0]) > 10


def test_changed_content_is_noticed():
    import gzip
    import io

    data = gzip.decompress(warc.record(5, "http://a/", b"good content", None)).replace(b"good", b"evil")
    with pytest.raises(ValueError, match="does not match"):
        list(warc.records(io.BytesIO(data)))
    assert [warc.page_of(warc.record_id(k, "", "")) for k in (0, -1, 5, 1 << 62, -(1 << 63))] == [0, -1, 5, 1 << 62, -(1 << 63)]


def test_no_pages(spark):
    folder = storage.new_folder(spark, "test-archives")
    warc.write(spark.createDataFrame([], PAGES), folder)
    assert warc.read(spark, folder).count() == 0
    storage.remove(folder)


def test_one_far_page_id_leaves_even_archives(spark):
    folder = storage.new_folder(spark, "test-archives")
    ids = [*range(500), 1 << 62, None, None]
    pages = spark.createDataFrame([("x" * 1000, f"http://a/{k}", page_id, 1, 2) for k, page_id in enumerate(ids)], PAGES)
    warc.write(pages, folder, shard_bytes=50_000)
    counts = [r["records"] for r in spark.read.json(f"{folder}/manifest").collect()]
    assert sum(counts) == len(ids) and len(counts) > 10 and max(counts) < 2 * min(counts)
    found = warc.read(spark, folder)
    assert found.rdd.getNumPartitions() == len(counts)
    assert sorted(r["page_id"] for r in found.collect() if r["page_id"] is not None) == ids[:-2]
    storage.remove(folder)
