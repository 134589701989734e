"""URL rules as a cascade of Bloom filters.

A URL is judged by the longest rule that fits its host and path. The rules are
encoded, not joined: a first Bloom filter holds the listed keys; a second one
the keys of the corpus that the first accepts wrongly; a third the listed keys
that the second accepts wrongly, and so on until nothing is wrong. Asked about
any key of the corpus, the cascade answers exactly. All work is done with
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bastion.llm.shared import cut_lineage, lower_ascii

BITS_PER_KEY = 12
HASHES = 6
#: Rules as (verdict, host and path).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


#: Bits that Spark gathers into one row (4096 bytes).
ROW_BITS = 1 << 15


class Filter:
    """A Bloom filter whose bits are a binary literal: ``BITS_PER_KEY`` bits for each key, sent to every task."""

    def __init__(self, keys: DataFrame, count: int, level: int):
        rows = max(1, -(-count * BITS_PER_KEY // ROW_BITS))
        self.size, self.level = rows * ROW_BITS if rows > 1 else max(64, count * BITS_PER_KEY), level
        at = keys.select(F.explode(self._places(F.col("key"))).alias("at"))
        bits = at.groupBy(F.expr(f"at div {ROW_BITS}").alias("row")).agg(F.bitmap_construct_agg(F.col("at") % ROW_BITS).alias("bits"))
        found = {row["row"]: bytes(row["bits"]) for row in bits.collect()}
        self.bits = b"".join(found.get(i, bytes(ROW_BITS // 8)) for i in range(rows))[:-(-self.size // 8)]

    def _places(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(F.lit(self.level * HASHES + i), key), F.lit(self.size)) for i in range(HASHES)])

    def accepts(self, key: Column) -> Column:
        """Whether the filter may hold the key; never false for one that it holds."""
        places, bits = self._places(key), F.lit(self.bits)

        def is_set(at: Column) -> Column:
            byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (at % 8).cast("int")) == 1
        return reduce(Column.__and__, [is_set(places[i]) for i in range(HASHES)])


class Cascade:
    """Exact membership of ``listed`` among ``universe`` (columns ``key``) by alternating filters.

    The filters' size follows the listed keys and the few keys that the level
    above gets wrong, not the corpus: each level passes on about one key in 300.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[Filter] = []
        inside = cut_lineage(listed.select("key").distinct())
        outside = universe.select("key").distinct().join(inside, "key", "left_anti")
        count = inside.count()
        while count:
            self.levels.append(Filter(inside, count, len(self.levels)))
            wrong = cut_lineage(outside.filter(self.levels[-1].accepts(F.col("key"))))
            inside, outside, count = wrong, inside, wrong.count()

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level to refuse it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.accepts(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first '://' up to '/', '?', '#' (A-Z lowered), and what follows up to '?' or '#'."""
    there = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return (F.when(there, lower_ascii(host)).otherwise(""), F.when(there, path).otherwise(""))


def _rule_keys(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The keys of a URL that could be rules, longest first: an ending of its host and a start of its path.

    Only as many host labels and path characters as some rule has are tried.
    """
    shapes = sorted({(r.partition("/")[0].count(".") + 1, len(r) - len(r.partition("/")[0])) for _, r in rules})
    keys = [F.when((F.length(path) >= length) & (F.size(F.split(host, r"\.")) >= labels),
                   F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
            for labels, length in shapes]
    return F.reverse(F.array_sort(F.array_compact(F.array(*keys)), lambda a, b: F.length(a) - F.length(b)))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's host, path, the longest rule that fits it, and the verdict.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    The default verdict holds for URLs that no rule fits. A null URL or one
    without '://' has an empty host and path. Repeated rows are judged alike; an
    empty table gives an empty result.
    """
    rules = list(rules)
    host, path = host_and_path(F.col(url_col))
    parts = (pages.select(F.col(id_col).alias(id_col), host.alias("host"), path.alias("path"))
             .withColumn("keys", _rule_keys(F.col("host"), F.col("path"), rules)))
    universe = cut_lineage(parts.select(F.explode("keys").alias("key")).distinct())
    listed = pages.sparkSession.createDataFrame(rules, "verdict string, key string")
    verdicts = sorted({verdict for verdict, _ in rules})
    cascades = {v: Cascade(listed.filter(F.col("verdict") == v), universe) for v in verdicts}

    def verdict_of(key: Column) -> Column:
        return F.coalesce(*[F.when(cascades[v].holds(key), v) for v in verdicts], F.lit(None).cast("string"))

    judged = F.transform("keys", lambda key: F.struct(key.alias("rule"), verdict_of(key).alias("verdict")))
    best = F.get(F.filter(judged, lambda j: j["verdict"].isNotNull()), F.lit(0))
    return (parts.withColumn("best", best)
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
