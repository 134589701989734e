"""Find credentials in texts and link the parts of credentials that come in several.

Three patterns are secrets by themselves: a value assigned to a telling name
(``assign``), an access key id (``access``) and a long hexadecimal string
(``hex``). A login name, a random-looking string or an address of a service is
weak evidence: each is reported only where the parts that make it usable stand
within the same scope. All work is done with column expressions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


class Kind(NamedTuple):
    """A pattern, a text that must occur for it to match, and the least length of one of its groups."""

    name: str
    pattern: str
    hints: tuple[str, ...]
    group: int = 0
    least: int = 1


BASE = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         (":", "="), group=2, least=6),
    Kind("access", r"AKIA[A-Z0-9]+", ("AKIA",), least=20),
    # Shorter runs never count, so the pattern can pass over them.
    Kind("hex", r"[0-9a-f]{24,}", ()),
)
WEAK = (
    Kind("identifier", r"""(?i)\b(user|username|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""",
         (":", "="), group=2, least=3),
    Kind("random", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])(?=[0-9+/_-]{0,40}[A-Za-z])[A-Za-z0-9+/_-]{20,}", ()),
    Kind("endpoint", r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x00-\x20"'<>]+""", ("://",), least=8),
)
KINDS = BASE + WEAK
ORDER = {kind.name: i for i, kind in enumerate(KINDS)}
#: Characters from the end of one part of a credential to the start of the next, at most.
SCOPE = 200
MASK = "[SECRET]"


def _matches(text: Column, kind: Kind) -> Column:
    """All matches of one kind: the characters since the last match, the match's own, and whether it is long enough."""
    pattern = F.lit(kind.pattern)
    matched = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = matched if kind.group == 0 else F.regexp_extract_all(text, pattern, F.lit(kind.group))
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matched))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), matched.alias("own"), measured.alias("part")), lambda m: F.struct(
        F.lit(ORDER[kind.name]).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["own"]).alias("own"),
        (F.length(m["part"]) >= kind.least).alias("counts")))
    possible = reduce(Column.__or__, [text.contains(h) for h in kind.hints]) if kind.hints else text.rlike(kind.pattern)
    return F.when(possible, found)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every text, as spans of its characters (code points, end exclusive).

    Returns one row per input row: ``id``, ``print`` (a hash of the text) and
    ``spans``, in order of start and kind: start, end, kind (a place in
    ``KINDS``) and ``after``, the end of all that earlier spans cover. Matches of
    a kind are the leftmost that do not overlap. A weak part counts if it stands
    outside the other secrets and, within ``SCOPE`` characters, an identifier
    meets a secret value, a random string an identifier or an endpoint, and an
    endpoint both. Null and empty texts have no spans; equal rows are each
    reported; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind int, gap int, own int, counts boolean>>")
    # The row number is given before matches multiply the rows.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.select(
        "row", "id", F.xxhash64("text").alias("print"),
        F.posexplode_outer(F.concat(*[F.coalesce(_matches(text, kind), none) for kind in KINDS])).alias("place", "match"))
    found = found.select("row", "id", "print", "place", "match.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap").cast("long") + F.col("own")).over(so_far)
    # A text without matches keeps its one row, whose kind is null.
    placed = (found.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.col("own"))
              .withColumn("counts", F.coalesce("counts", F.lit(False))))

    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)

    def stands(*names: str) -> Column:
        part = F.col("counts") & F.col("kind").isin([ORDER[n] for n in names])
        behind = F.col("start") - F.max(F.when(part, F.col("end"))).over(so_far) <= SCOPE
        ahead = F.min(F.when(part, F.col("start"))).over(to_come) - F.col("end") <= SCOPE
        return F.coalesce(behind, F.lit(False)) | F.coalesce(ahead, F.lit(False))

    base = F.col("kind") < len(BASE)
    value, login, service = stands("assign", "hex", "random"), stands("access", "identifier"), stands("endpoint")
    linked = (placed.withColumn("value", value).withColumn("login", login).withColumn("service", service)
              .withColumn("covered", F.coalesce(F.max(F.when(base & F.col("counts"), F.col("end"))).over(before), F.lit(0))))
    usable = (F.when(base, True).when(F.col("covered") > F.col("start"), False)
              .when(F.col("kind") == ORDER["identifier"], F.col("value"))
              .when(F.col("kind") == ORDER["random"], F.col("login") | F.col("service"))
              .otherwise(F.col("value") & F.col("login")))
    kept = linked.withColumn("counts", F.col("counts") & usable)
    kept = kept.withColumn("after", F.coalesce(F.max(F.when(F.col("counts"), F.col("end"))).over(before), F.lit(0)))
    span = F.when(F.col("counts"), F.struct("start", "kind", "end", "after"))
    return (kept.groupBy("row", "id", "print").agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .select("id", "print", "spans"))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each base kind it holds and where all of them stand.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the base spans,
    written as kind:start:end with commas between) and spans (all, written alike).
    """
    spans = F.col("spans")

    def count(kind: Kind) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == ORDER[kind.name])).cast("long").alias(f"n_{kind.name}")

    base = F.filter(spans, lambda s: s["kind"] < len(BASE))
    return secret_spans(docs).select(F.col("id").alias("doc_id"), *map(count, BASE),
                                     F.sha2(_written(base), 256).alias("base_sha256"), _written(spans).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by ``MASK``; all rows and columns stay.

    Null and empty texts stay as they are; rows without a doc_id and repeated
    rows are masked alike. An empty table gives an empty result.
    """
    found = (secret_spans(docs).filter(F.size("spans") > 0).dropDuplicates(["id", "print"])
             .select(F.col("id").alias("__id"), F.col("print").alias("__print"), F.col("spans").alias("__spans")))
    text, spans = docs["text"], F.col("__spans")
    pieces = F.transform(spans, lambda s: F.when(s["start"] >= s["after"], F.concat(
        F.substring(text, s["after"].cast("int") + 1, (s["start"] - s["after"]).cast("int")), F.lit(MASK))).otherwise(""))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])).cast("int") + 1, F.length(text))
    masked = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    same = docs["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(text) == found["__print"])
    joined = docs.join(found.hint("shuffle_hash"), same, "left")
    return joined.select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])
