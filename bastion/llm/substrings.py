"""Remove repeated passages, by factoring documents against all earlier text.

All text is a reference, indexed in blocks: runs of windows of ``WINDOW`` words,
brought together by a short word group that equal windows choose alike. Each
block is parsed from left to right: as long as the following windows continue
the same earlier occurrence, they belong to one factor (relative Lempel-Ziv
parsing), written as a reference to where the words stand first. Windows that
reach over the end of a factor or a block are looked up as well, so the factors
cover exactly the words of windows seen before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.llm.shared import cut_lineage
from bastion.llm.wordhash import PLAIN, pieces, text_buffer, window_hashes, word_hashes

#: Words of a passage that counts as repeated.
WINDOW = 20
#: Words of the group that decides which block a window belongs to.
ANCHOR = 3
#: Bytes of text whose windows share a block, about.
BLOCK_BYTES = 8 << 20
#: Share of documents from which frequent anchors are learned, and their least number.
SAMPLED, LEAST_SAMPLED = 1 / 512, 2_000
#: An anchor is frequent if its windows would fill this share of a block; they are spread over all blocks instead.
FREQUENT = 1 / 8
#: Frequent anchors that are told to every task, the most frequent ones.
MOST_FREQUENT = 1 << 20
#: Blocks are dealt to this many tasks at most; a task takes one block after the other.
MOST_TASKS = 50_000
#: Recent windows that a task remembers, so that a passage common to many texts is sent once and not for every piece.
REMEMBERED = 1 << 21
NO_ID = (1 << 63) - 1

_FACTOR = [("doc_id", np.int64), ("start", np.int64), ("words", np.int64), ("ref_doc_id", np.int64), ("ref_start", np.int64)]
FACTORS = "doc_id long, start long, words long, ref_doc_id long, ref_start long"
_BLOCK = "block long, docs binary, starts binary, lengths binary, hashes binary, factors binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _windows(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, hash and anchor of every window that lies within one text."""
    hashes = window_hashes(words, WINDOW)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hashes, hashes
    anchors = _least(window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(hashes)]
    start = np.arange(len(hashes))
    whole = start + WINDOW <= offsets[text + 1]
    return text[whole], (start - offsets[text])[whole], hashes[whole], anchors[whole]


def _first_places(keys: np.ndarray) -> np.ndarray:
    """For each key, where it stands first."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    first = np.empty(len(keys), dtype=np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _factors(docs: np.ndarray, starts: np.ndarray, ref_docs: np.ndarray, ref_starts: np.ndarray) -> np.ndarray:
    """Factors of windows in order of document and start, each given with an earlier occurrence or with itself."""
    at = np.flatnonzero((ref_docs != docs) | (ref_starts != starts))
    doc, start, ref_doc, ref_start = docs[at], starts[at], ref_docs[at], ref_starts[at]
    goes_on = ((doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1)
               & (ref_doc[1:] == ref_doc[:-1]) & (ref_start[1:] == ref_start[:-1] + 1))
    begin = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(at) else at
    factors = np.empty(len(begin), dtype=_FACTOR)
    factors["doc_id"], factors["start"] = doc[begin], start[begin]
    factors["words"] = np.diff(np.append(begin, len(at))) + WINDOW - 1
    factors["ref_doc_id"], factors["ref_start"] = ref_doc[begin], ref_start[begin]
    return factors


class _Memory:
    """The last windows that a task has sent, one for each remainder of their hashes, and where they stand."""

    def __init__(self, size: int):
        self.keys = np.zeros(size, dtype=np.uint64)
        self.docs = np.full(size, NO_ID, dtype=np.int64)
        self.starts = np.full(size, np.iinfo(np.int32).max, dtype=np.int32)

    def earlier(self, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows were sent from an earlier place, and that place; the others are remembered."""
        slot = (keys % np.uint64(len(self.keys))).astype(np.int64)
        own_docs, own_starts = self.docs[slot], self.starts[slot]
        known = (self.keys[slot] == keys) & ((own_docs < docs) | ((own_docs == docs) & (own_starts < starts)))
        new = slot[~known]
        self.keys[new], self.docs[new], self.starts[new] = keys[~known], docs[~known], starts[~known]
        return known, own_docs[known], own_starts[known]


def _post(blocks: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send windows to their blocks; those that the task has sent from an earlier place are parsed here."""
        memory = _Memory(REMEMBERED)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            in_order = np.argsort(ids, kind="stable")
            ids = ids[in_order]
            data, bounds = text_buffer(batch.column(1).take(pa.array(in_order)))
            for low, high in pieces(bounds):
                text, start, hashes, anchors = _windows(*word_hashes(data, bounds[low:high + 1], PLAIN))
                if not len(text):
                    continue
                docs = ids[low + text]
                ref = _first_places(hashes)
                first = np.flatnonzero(ref == np.arange(len(ref)))
                ref_docs, ref_starts = docs[ref], start[ref]
                known, known_docs, known_starts = memory.earlier(hashes[first], docs[first], start[first])
                ref_docs[first[known]], ref_starts[first[known]] = known_docs, known_starts
                factors = _factors(docs, start, ref_docs, ref_starts)
                first = first[~known]
                docs, start, hashes, anchors = docs[first], start[first], hashes[first], anchors[first]
                anchors = np.where(np.isin(anchors, frequent), hashes, anchors) if len(frequent) else anchors
                block = (anchors % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                block, docs, start, hashes = (a[order] for a in (block, docs, start, hashes))
                new = np.ones(len(block), dtype=bool)
                new[1:] = (block[1:] != block[:-1]) | (docs[1:] != docs[:-1]) | (start[1:] != start[:-1] + 1)
                run = np.flatnonzero(new)
                length = np.diff(np.append(run, len(block))).astype(np.int32)
                own = (factors["doc_id"] % blocks + blocks) % blocks
                factors, own = factors[np.argsort(own, kind="stable")], np.sort(own)
                rows = []
                for b in np.union1d(block, own).tolist():
                    i, j = np.searchsorted(block, [b, b + 1])
                    r, s = np.searchsorted(run, [i, j])
                    p, q = np.searchsorted(own, [b, b + 1])
                    rows.append((b, docs[run[r:s]].tobytes(), start[run[r:s]].astype(np.int32).tobytes(), length[r:s].tobytes(),
                                 hashes[i:j].tobytes(), factors[p:q].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k else pa.int64()) for k, c in enumerate(zip(*rows))],
                    names=[f.split()[0] for f in _BLOCK.split(", ")])
    return post


def _factor_block(table: pa.Table) -> pa.Table:
    """Parse all windows of one block against each other, in order of document and start."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)

    docs, starts, lengths = column("docs", np.int64), column("starts", np.int32), column("lengths", np.int32)
    keys = column("hashes", np.uint64)
    first = np.cumsum(lengths) - lengths
    order = np.lexsort((starts, docs))
    size = lengths[order]
    within = np.arange(len(keys)) - np.repeat(np.cumsum(size) - size, size)
    docs, starts = np.repeat(docs[order], size), np.repeat(starts[order], size) + within
    ref = _first_places(keys[np.repeat(first[order], size) + within])
    factors = np.concatenate([_factors(docs, starts, docs[ref], starts[ref]), column("factors", np.dtype(_FACTOR))])
    return pa.table({name: np.ascontiguousarray(factors[name]) for name, _ in _FACTOR})


def _factor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the blocks of a partition that is sorted by block, one at a time."""
    block, held = None, []
    for batch in batches:
        ids = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for i, j in zip(edges, edges[1:]):
            if i < j and held and ids[i] != block:
                yield from _factor_block(pa.Table.from_batches(held)).to_batches()
                held = []
            if i < j:
                block = ids[i]
                held.append(batch.slice(i, j - i))
    if held:
        yield from _factor_block(pa.Table.from_batches(held)).to_batches()


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch.column(1))
        for low, high in pieces(bounds):
            anchors, n = np.unique(_windows(*word_hashes(data, bounds[low:high + 1], PLAIN))[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], names=["anchor", "n"])


def repeated_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Factors of all documents: runs of words that stand earlier, and where.

    Returns doc_id, start and words (the run), ref_doc_id and ref_start (an
    earlier occurrence: in a document with a smaller id, or before in the same).
    A run has at least ``WINDOW`` words; runs may overlap. Together they cover
    every word of every window whose words stand earlier, and no other word.
    Windows are equal if 64 bits of their hashes are.
    """
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = texts.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, -(-(size["bytes"] or 0) // BLOCK_BYTES))
    sample = texts.sample(min(1.0, max(SAMPLED, LEAST_SAMPLED / max(1, size["n"]))), seed=1)
    counts = cut_lineage(sample.mapInArrow(_anchor_counts, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")))
    least = FREQUENT / blocks * (counts.agg(F.sum("n")).first()[0] or 0)
    top = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "anchor").limit(MOST_FREQUENT).toArrow()
    frequent = top["anchor"].to_numpy().view(np.uint64)
    tasks = min(blocks, MOST_TASKS)
    return (texts.mapInArrow(_post(blocks, frequent), _BLOCK)
            .repartitionById(tasks, F.expr(f"int(block % {tasks})")).sortWithinPartitions("block").mapInArrow(_factor_blocks, FACTORS))


def _cut(texts: pa.Array, starts: pa.Array, words: pa.Array) -> pa.Array:
    """Number of words, number removed, and hash of the words that stay."""
    totals, removed, hashes = [], [], []
    for text, start, size in zip(texts, starts, words):
        own = (text.as_py() or "").encode().split()
        totals.append(len(own))
        if start.is_valid:
            edges = np.zeros(len(own) + 1, dtype=np.int64)
            begin = start.values.to_numpy()
            end = np.minimum(begin + size.values.to_numpy(), len(own))
            np.add.at(edges, np.minimum(begin, len(own)), 1)
            np.add.at(edges, end, -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        removed.append(totals[-1] - len(own))
        hashes.append(hashlib.sha256(b" ".join(own)).hexdigest())
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(hashes, pa.string())],
                                      names=["n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document, how many words stand in passages seen before, and a hash of what is left without them.

    Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words, joined
    by one space). Null and empty texts have no words. A null doc_id comes after
    all others. Rows that repeat a doc_id with the same text get the same
    result, with another text they are cut by the factors of both. An empty
    table gives an empty result.
    """
    spans = (repeated_factors(docs).groupBy("doc_id")
             .agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("words").cast("int").alias("words"))).alias("spans"))
             .select(F.col("doc_id").alias("__id"), F.col("spans.start").alias("starts"), F.col("spans.words").alias("words")))
    cut = F.arrow_udf(_cut, "n_words long, n_removed long, kept_sha256 string")
    texts = docs.select("doc_id", "text")
    joined = texts.join(spans.hint("shuffle_hash"), F.coalesce(texts["doc_id"], F.lit(NO_ID)) == spans["__id"], "left")
    return joined.select("doc_id", cut("text", "starts", "words").alias("cut")).select("doc_id", "cut.*")
