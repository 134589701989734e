"""Find periodic runs: stretches of words that repeat the same phrase over and over.

Two places of a text that go on alike for at least as many words as lie between
them are the first two rounds of a run. They are found among the suffixes of the
text: neighbouring suffixes in sorted order are united in order of decreasing
common length (as Kruskal's algorithm adds edges), each class keeps its places in
order, and whenever two classes become one, only places that become neighbours
can start a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.llm.wordhash import pieces, text_buffer, window_hashes, word_hashes

#: Words of the shortest stretch that counts as a run; its phrase stands at least twice in it.
SHORTEST = 12
#: Words compared at once when the common length of two places is measured.
COMPARED = 1 << 16

FOUND = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


def _suffix_ranks(words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The place of each suffix among all, in order of text and words; only ties are sorted again, by twice as many words."""
    n = len(words)
    order = np.lexsort((words, text))
    new = np.ones(n, dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(first, size)
    tied = order[np.repeat(size > 1, size)]
    reach = 1
    while len(tied):
        after = tied + reach
        key = rank[tied] * (n + 1) + np.where(after < ends[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        group = rank[tied]
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = group + np.arange(len(tied)) - np.repeat(begins, np.diff(np.append(begins, len(tied))))
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(tied)))
        rank[tied] = np.repeat(place[first], size)
        tied = tied[np.repeat(size > 1, size)]
        reach *= 2
    return rank


def _common_lengths(words: np.ndarray, left: np.ndarray, right: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words each pair of places has in common from there on, within their text."""
    most = ends[left] - np.maximum(left, right)
    common = np.zeros(len(left), dtype=np.int64)
    going = np.flatnonzero(most > 0)
    width = 8
    while len(going):
        step = np.arange(width)
        apart = []
        for part in np.array_split(going, -(-len(going) * width // COMPARED)):
            at = common[part][:, None] + step
            inside = at < most[part][:, None]
            at = np.where(inside, at, 0)
            same = inside & (words[left[part][:, None] + at] == words[right[part][:, None] + at])
            apart.append(np.where(same.all(axis=1), width, same.argmin(axis=1)))
        apart = np.concatenate(apart)
        common[going] += apart
        going = going[apart == width]
        width = min(2 * width, COMPARED)
    return common


def _neighbours(words: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, the one before it in sorted order and their common length (0 for the first of a text).

    If the words before both are the same, the common length is one less than
    that of the suffix before, so only the others are compared word by word.
    """
    n = len(words)
    rank = _suffix_ranks(words, text, ends)
    sorted_at = np.empty(n, dtype=np.int64)
    sorted_at[rank] = np.arange(n)
    before = np.where(rank > 0, sorted_at[rank - 1], -1)
    alone = (before < 0) | (text[before] != text)
    before[alone] = np.arange(n)[alone]
    fresh = alone | (np.arange(n) == starts) | (before == starts) | (words[np.arange(n) - 1] != words[before - 1])
    at = np.flatnonzero(fresh)
    measured = np.zeros(len(at), dtype=np.int64)
    pairs = ~alone[at]
    measured[pairs] = _common_lengths(words, at[pairs], before[at[pairs]], ends)
    last = np.cumsum(fresh) - 1
    return before, np.maximum(measured[last] - (np.arange(n) - at[last]), 0)


def _seeded_runs(words: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by uniting suffixes in order of decreasing common length."""
    before, common = _neighbours(words, text, starts, ends)
    edges = np.flatnonzero(common >= SHORTEST // 2)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    owner = {}
    runs = []

    def root(x: int) -> int:
        while (up := owner[x]) != x:
            owner[x] = x = owner[up]
        return x

    places = {}
    for i, j, length in zip(edges.tolist(), before[edges].tolist(), common[edges].tolist()):
        for x in (i, j):
            if x not in owner:
                owner[x], places[x] = x, [x]
        small, large = root(i), root(j)
        if len(places[small]) > len(places[large]):
            small, large = large, small
        moved, kept = places.pop(small), places[large]
        for x in moved:
            k = bisect_left(kept, x)
            if k and x - kept[k - 1] <= length:
                runs.append((kept[k - 1], x, length))
            if k < len(kept) and kept[k] - x <= length:
                runs.append((x, kept[k], length))
        if len(moved) > 16:
            kept += moved
            kept.sort()
        else:
            for x in moved:
                insort(kept, x)
        owner[small] = large
    return [(i, j - i + length, j - i) for i, j, length in runs
            if j - i + length >= SHORTEST and (i == starts[i] or words[i - 1] != words[j - 1])]


def periodic_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of all texts whose words lie between ``offsets``: rows (text, start, length, period), in this order.

    A text in which no ``SHORTEST / 2`` words in a row come again has no run
    and is left out before anything is sorted.
    """
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    half = SHORTEST // 2
    hashes = window_hashes(words, half)
    whole = np.arange(len(hashes)) + half <= offsets[text[:len(hashes)] + 1]
    keys = np.stack([text[:len(hashes)][whole].astype(np.uint64), hashes[whole]])
    order = np.lexsort(keys[::-1])
    again = (keys[:, order][:, 1:] == keys[:, order][:, :-1]).all(axis=0)
    chosen = np.unique(keys[0, order][1:][again]).astype(np.int64)
    if not len(chosen):
        return np.zeros((0, 4), dtype=np.int64)
    own = np.isin(text, chosen)
    size = sizes[chosen]
    first = np.cumsum(size) - size
    starts, ends = np.repeat(first, size), np.repeat(first + size, size)
    found = _seeded_runs(words[own], text[own], starts, ends)
    runs = np.array([(text[own][i], i - starts[i], n, p) for i, n, p in found], dtype=np.int64).reshape(-1, 4)
    return runs[np.lexsort(runs.T[::-1])]


def _without_repeats(text: str, runs: np.ndarray) -> str:
    """The words joined by one space, without those of a run that come after its first round."""
    own = text.encode().split()
    if len(runs):
        edges = np.zeros(len(own) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        own = [own[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(own).decode()


def _find(texts: pa.Array) -> pa.Array:
    """The columns of ``FOUND`` for each text."""
    data, bounds = text_buffer(texts)
    runs, counts, sizes, collapsed = [], [], [], []
    for low, high in pieces(bounds):
        words, offsets = word_hashes(data, bounds[low:high + 1])
        found = periodic_runs(words, offsets)
        cuts = np.searchsorted(found[:, 0], np.arange(high - low + 1))
        runs.append(found[:, 1:])
        counts.append(np.diff(cuts))
        sizes.append(np.diff(offsets))
        collapsed += [_without_repeats(texts[low + i].as_py() or "", found[a:b, 1:]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    spans = np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64)
    ends = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
    names = ["start", "length", "period"]
    items = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in spans.T], names=names)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), items), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
         pa.array(collapsed, pa.string())], names=["runs", "n_words", "collapsed"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's periodic runs, and its words without the repetitions.

    Returns doc_id, runs (start and length in words, and the smallest period, by
    start and period), n_words and collapsed: the words joined by one space, of
    each run only the first round. A run has at least ``SHORTEST`` words and two
    rounds, and no word beside it continues it. Words are separated by white
    space; null and empty texts have none. Repeated rows are treated alike,
    each on its own; an empty table gives an empty result.
    """
    found = F.arrow_udf(_find, FOUND)
    return docs.select(F.col(id_col).alias("doc_id"), found(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of ``find_runs``: how many runs, the longest of them, and hashes of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
