"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint. Fingerprints are cut by a fixed family of
bit masks built so that any two fingerprints within the radius agree under at
least one mask: no near pair is missed, whatever the data. Fingerprints that
meet another one under a mask are then linked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bastion.llm.components import least_reachable
from bastion.llm.shared import cut_lineage

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks; any ``radius`` bit positions are all left out by one of them.

    Position i carries a non-zero vector of radius + 1 bits. Mask v keeps the
    positions whose vector has an odd inner product with v. ``radius`` vectors
    cannot span the whole space, so some v is orthogonal to all of them.
    """
    count = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % count + 1) & v).bit_count() % 2)
            for v in range(1, count + 1)]


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: a bit is set if over half of the shingles' hashes have it.

    Shingles are ``shingle`` consecutive words, repeats included; a text of
    fewer words is one shingle, a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, n, BLOCK):
        part = words[first:min(first + BLOCK, n) + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), dtype=np.int64, count=len(part)) + 1)
        starts = np.concatenate([[0], ends[:-1]])
        width = min(shingle, len(part))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[:len(part) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return _signed(sum(1 << int(i) for i in np.flatnonzero(2 * votes > n)))


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle) for t in texts), type=pa.int64())
    return simhash(text)


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between ids of distinct fingerprints within ``radius`` bits (columns a, b).

    Only fingerprints that share a masked value with another are looked at
    closer. They are posted under themselves and every fingerprint one bit
    away: two that are at most two bits apart meet there, and such a meeting
    place holds at most 65 fingerprints, however large the near-copy group.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
                                for i, m in enumerate(covering_masks(radius))]))
    posted = prints.select("print", "id", masks.alias("at"))
    shared = posted.groupBy("at").agg(F.count("*").alias("n")).filter("n > 1").select("at")
    close = posted.join(shared, "at").select("print", "id").distinct()
    around = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)]))
    met = (close.select("print", "id", around.alias("flip"))
           .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("place"))
           .agg(F.collect_list("id").alias("ids"), F.min("id").alias("least"),
                F.min(F.when(F.col("flip") == 0, F.col("id"))).alias("centre"))
           .filter(F.size("ids") > 1))
    hub = F.col("least") if radius == 2 else F.col("centre")
    return (met.filter(hub.isNotNull())
            .select(F.explode("ids").alias("a"), hub.alias("b")).filter("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest document id reachable over near links.

    Returns ``id``, ``print`` (signed 64-bit) and ``component``, one row per
    input row. Documents are linked if their fingerprints differ in at most
    ``radius`` bits (0, 1 or 2). Null and empty texts have fingerprint zero and
    are linked like any other. Rows that repeat an id form one document with
    the links of all their texts. A null id is kept with a null component unless
    a document with an id is reachable. An empty table gives an empty result.
    """
    if radius not in (0, 1, 2):
        raise ValueError("radius must be 0, 1 or 2")
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")))
    classes = prints.groupBy("print").agg(F.min("id").alias("id"))
    repeated = (prints.filter("id is not null").groupBy("id").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                .filter("low != high").select("id"))
    same_row = (prints.join(repeated, "id").join(classes.withColumnRenamed("id", "b"), "print")
                .select(F.col("id").alias("a"), "b"))
    known = cut_lineage(classes.filter("id is not null"))
    links = same_row if radius == 0 else same_row.unionByName(_links(known, radius))
    reached = least_reachable(links)
    labels = (classes.join(reached, classes["id"] == reached["node"], "left")
              .select("print", F.coalesce("component", "id").alias("component")))
    return prints.join(labels, "print").select("id", "print", "component")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose three-word-shingle fingerprints differ in two bits at most.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group.
    """
    found = near_duplicates(docs, shingle=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without their near copies: of each group, the one with the smallest id stays.

    Rows that repeat another one whole stay once. Rows without an id are no
    one's copy otherwise, and all stay.
    """
    seen = (near_duplicates(docs, shingle=3, radius=2).groupBy(F.col("id").alias("__id"))
            .agg(F.max(F.coalesce(F.col("id") != F.col("component"), F.lit(False))).alias("copy"), F.count("*").alias("rows")))
    seen = cut_lineage(seen.filter("copy or rows > 1"))
    same = docs["doc_id"].eqNullSafe(seen["__id"])
    return (docs.join(seen, same, "left_anti")
            .unionByName(docs.join(seen.filter("not copy"), same, "left_semi").dropDuplicates()))
