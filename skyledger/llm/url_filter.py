"""Allow or block pages by their url: written rules first, then a list of blocked hosts.

The host list is applied through cascades of Bloom filters built over all hosts of the corpus, so the answer is exact
and no join is needed. The hosts are dealt into shards of bounded size with a cascade each. A shard's cascade travels
with the pages of its hosts, ahead of them, and pages of one host are spread over several copies of it, so neither a
long list nor a host with many pages has to fit anywhere.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bloom_cascade import Cascade
from skyledger.llm.weighted_splits import entry

#: A host is blocked as a whole if the rules block at least this share of its pages.
BLOCKED_SHARE = 0.3
#: Hosts in a shard, on average.
SHARD_HOSTS = 100_000
#: Pages that are looked up in one copy of a shard's cascade, on average.
COPY_PAGES = 500_000


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the url's path begins with the rule's."""

    allow: bool
    host: str
    path: str


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a url; both empty without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, allowed): the longest rule that fits each page, or null, and its verdict."""
    host, path = host_and_path()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    found, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):  # later ones are longer and go first
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(rule.host + rule.path)).otherwise(found)
        allowed = F.when(fits, F.lit(rule.allow)).otherwise(allowed)
    return parts.select("page_id", "host", "path", found.alias("rule"), allowed.alias("allowed"))


def blocked_hosts(judged: DataFrame) -> DataFrame:
    """The hosts (host) with a good part of their pages blocked by a rule."""
    counts = judged.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(~F.col("allowed")).alias("blocked"))
    return counts.where(F.col("blocked") >= BLOCKED_SHARE * F.col("pages")).select("host")


def _keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table.column(name).to_numpy().view(np.uint64) for name in ("h1", "h2")], axis=1)


def cascades(hosts: DataFrame, blocked: DataFrame, shards: int) -> DataFrame:
    """(shard, cascade binary): for each shard, a cascade of its blocked hosts over all its hosts.

    `hosts` and `blocked` have a column host, which may repeat. Blocked hosts without a page are of no use and only
    cost room.
    """
    both = hosts.select("host", F.lit(False).alias("listed")).union(blocked.select("host", F.lit(True).alias("listed")))
    keys = both.groupBy("host").agg(F.max("listed").alias("listed")).select(*_hashes(shards), "listed")

    def built(table: pa.Table) -> pa.Table:
        keys, listed = _keys(table), table.column("listed").to_numpy()
        data = Cascade.of(keys[listed], keys[~listed]).to_bytes()
        return pa.table({"shard": table.column("shard")[:1], "cascade": pa.array([data], pa.binary())})

    return keys.groupBy("shard").applyInArrow(built, "shard bigint, cascade binary")


def _hashes(shards: int) -> list[Column]:
    return [F.pmod(F.xxhash64("host", F.lit("shard")), F.lit(shards)).cast("bigint").alias("shard"),
            F.xxhash64("host").alias("h1"), F.xxhash64(F.lit("second"), "host").alias("h2")]


def judge(pages: DataFrame, rules: list[Rule], shard_hosts: int = SHARD_HOSTS, copy_pages: int = COPY_PAGES) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) per page.

    The longest fitting rule decides. Without one, a page is blocked if the rules block at least BLOCKED_SHARE of its
    host's pages, else allowed. Urls without `://` and null ones have an empty host and path. Other columns are ignored, and
    repeated rows come back repeated.
    """
    judged = with_rule(pages, rules)
    hosts = judged.groupBy("host").count().agg(F.count("*")).first()[0]
    shards = max(1, -(-hosts // shard_hosts))
    left = judged.where("rule is null").select("page_id", "host", "path", *_hashes(shards))
    loads = dict(left.groupBy("shard").count().collect())
    copies = entry([-(-loads.get(shard, 0) // copy_pages) or 1 for shard in range(shards)], F.col("shard"))
    open_pages = left.select("*", F.pmod(F.xxhash64("page_id", "path"), copies).alias("copy"),
                             F.lit(None).cast("binary").alias("cascade"))
    filters = cascades(judged, blocked_hosts(judged), shards).select(
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"), "shard", F.lit(0).cast("bigint").alias("h1"),
        F.lit(0).cast("bigint").alias("h2"), F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)).alias("copy"),
        "cascade")
    together = open_pages.union(filters).repartition("shard", "copy").sortWithinPartitions(
        "shard", "copy", F.desc_nulls_last("cascade"))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade([])
        for batch in batches:
            keys, starts = _keys(batch), batch.column("cascade").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *np.flatnonzero(starts).tolist(), batch.num_rows]
            blocked = np.zeros(batch.num_rows, bool)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b and starts[a]:
                    cascade = Cascade.from_bytes(batch.column("cascade")[a].as_py())
                blocked[a:b] = cascade.lists(keys[a:b])
            found = pa.record_batch([*batch.select(["page_id", "host", "path"]).columns, pa.array(~blocked)],
                                    ["page_id", "host", "path", "allowed"])
            yield found.filter(pa.array(~starts))

    rest = together.mapInArrow(looked_up, "page_id bigint, host string, path string, allowed boolean")
    every = judged.where("rule is not null").union(
        rest.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), "allowed"))
    return every.select("page_id", "host", "path", "rule",
                        F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"))
