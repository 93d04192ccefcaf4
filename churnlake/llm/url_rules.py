"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is written backwards (``www.example.org`` as ``org.example.www.``), so a
host with all its subdomains is one interval of keys, and intervals are either
nested or apart.  URLs and rules are dealt to the same key ranges and sorted
together; one sweep over a range keeps a stack of the rules whose interval is
open and judges each URL by it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 50


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _range_bounds(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the URLs into ``ranges`` similar parts, from a fixed-size sample: one URL of every hash place."""
    draw = F.xxhash64("page_id", "key")
    place = F.pmod(draw, F.lit(SAMPLES_PER_RANGE * ranges)).alias("place")
    drawn = keys.groupBy(place).agg(F.min(F.struct(draw.alias("draw"), "key")).getField("key").alias("key")).select("key").collect()
    found = sorted(r.key for r in drawn)
    return [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []


def _deal(bounds: list[str]):
    """Range numbers of a URL key (one, by hash among equal bounds) or of a rule (every range its interval meets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, is_rule, draw in zip(*(batch.column(c).to_pylist() for c in ("key", "is_rule", "draw"))):
                low, high = bisect_left(bounds, key), bisect_right(bounds, key)
                if is_rule:
                    out.append(list(range(low, bisect_right(bounds, key + "\U0010ffff") + 1)))
                else:
                    out.append([low + draw % (high - low + 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int32()))], names=[*batch.schema.names, "ranges"])

    return run


class _OpenRules:
    """The stack of nested host intervals that hold the current key, each with its rules by path."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def close_until(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        held = self.stack[-1][1].get(path)
        if held is None or (verdict, rule) > (held[1], held[0]):
            self.stack[-1][1][path] = (rule, verdict)

    def judge(self, path: str) -> tuple[str | None, str | None]:
        best = (-1, -1, None, None)
        for key, rules in self.stack:
            for length in {len(p) for p in rules if len(p) <= len(path)}:
                found = rules.get(path[:length])
                if found and (len(key) + length, len(key)) > best[:2]:
                    best = (len(key) + length, len(key), *found)
        return best[2:]


def _sweep(default: str):
    names = ["page_id", "host", "path", "rule", "verdict"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rules = None, _OpenRules()
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("range", "key", "is_rule", "page_id", "host", "path", "rule", "verdict"))
            for part, key, is_rule, page_id, host, path, rule, verdict in zip(*columns):
                if part != place:
                    place, rules = part, _OpenRules()
                rules.close_until(key)
                if is_rule:
                    rules.open(key, path, rule, verdict)
                else:
                    found, answer = rules.judge(path) if host else (None, None)
                    out.append((page_id, host, path, found, answer or default))
            kinds = (pa.int64(), *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names=names)

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` (a prefix, like ``/``) and ``verdict``.  A rule
    fits its host and all subdomains when the path starts with its own; the
    longest rule wins, then the one with the longer host, and of equal rules
    that disagree ``block``.  ``rule`` is host and path of the winner; where no
    rule fits it is NULL and the verdict is ``default``.  A NULL URL or one
    without ``://`` has an empty host and path, and no rule fits it.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn("key", host_key(F.col("host")))
    urls = urls.select("key", F.lit(False).alias("is_rule"), F.pmod(F.xxhash64("page_id", "path"), F.lit(1 << 30)).alias("draw"), "page_id", "host", "path",
                       F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    known = rules.where("host is not null and path is not null and verdict is not null").select(
        host_key(F.col("host")).alias("key"), F.lit(True), F.lit(0).cast("long"), F.lit(None).cast("long"), "host", "path", F.concat("host", "path"), "verdict"
    )
    both = urls.union(known)
    schema = "key string, is_rule boolean, draw long, page_id long, host string, path string, rule string, verdict string, ranges array<int>"
    dealt = both.mapInArrow(_deal(_range_bounds(urls, ranges)), schema).withColumn("range", F.explode("ranges")).drop("ranges", "draw")
    ordered = dealt.repartition(ranges, "range").sortWithinPartitions("range", "key", F.desc("is_rule"))
    return ordered.mapInArrow(_sweep(default), "page_id long, host string, path string, rule string, verdict string")
