"""Find documents that contain benchmark items, by greedy string tiling.

A benchmark item and a document that share a seed (five consecutive words, or
the whole of a shorter item) are compared by tiles: the longest run of words that
both have and no earlier tile covers is marked, again and again, until no run of
seed length is left. The share of the item's words under tiles does not depend on
their order, so a passage with its sentences moved around is found as well.

A phrase that many items share is looked up once for each text, however often the
text repeats it, and tiles are laid for one pair at a time, only where the shared
seeds reach over enough of the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bastion.llm.wordhash import ALPHANUMERIC, RunHashes, pieces, text_buffer, window_hashes, word_hashes

SEED_WORDS = 5
#: Words of the shortest item that is looked for; one or two words stand in ordinary texts.
SHORTEST_ITEM = 3
#: Share of an item's words that must lie under tiles.
COVERAGE = 0.6
#: Bytes of benchmark text that are compared with the documents in one pass; a larger benchmark takes more passes.
PASS_BYTES = 32 << 20
#: Words of items that are looked up together, which bounds what one text can bring up at once.
INDEX_WORDS = 1 << 20
#: Characters of scripts written without spaces, each of which is a word, and punctuation beyond ASCII.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
PUNCTUATION = ("\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u206f\u20a0-\u20cf\u2190-\u2bff\u3000-\u3004\u3008-\u3020"
               "\ufe10-\ufe6f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65")

MATCHES = "doc_id long, item_id long, coverage double, tiles int, longest_tile int, first_word int, last_word int"
_NAMES = [field.split()[0] for field in MATCHES.split(", ")]
_TYPES = [pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]


def separate_words(texts: pa.Array) -> pa.Array:
    """Texts with a space for punctuation beyond ASCII and around each character of an unspaced script."""
    return pc.replace_substring_regex(texts, pattern=f"([{UNSPACED}])|[{PUNCTUATION}]", replacement=r" \1 ")


def _free(marked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """From each word on, how many follow without a mark or a gap between their places."""
    n = len(marked)
    stops = np.flatnonzero(marked | np.concatenate([[False], np.diff(places) != 1]))
    after = np.append(stops, n)[np.searchsorted(stops, np.arange(n), side="right")]
    return np.where(marked, 0, after - np.arange(n))


def tile(item: np.ndarray, text: np.ndarray, places: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (length, start in the item, place in the text) of ``seed`` words or more.

    ``text`` has the words at ``places`` of a text, in order. The longest run
    without marks that both have becomes a tile; of equally long ones the first
    in the item, then in the text. Runs are found by their rolling hashes, and
    the greatest length by halving, as a common run holds all shorter ones.
    """
    marks = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    order = np.arange(len(item)), places
    hashes = RunHashes(item), RunHashes(text)
    found = []

    def runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For item and text, the starts of all free runs of this length and their hashes."""
        starts = [np.flatnonzero(_free(m, at) >= length) for m, at in zip(marks, order)]
        return [(s, h.of(s, length)) for s, h in zip(starts, hashes)]

    most = min(len(item), len(text))
    while most >= seed:
        least, above = seed - 1, most + 1
        while above - least > 1:
            length = (least + above) // 2
            (_, a), (_, b) = runs(length)
            least, above = (length, above) if np.isin(a, b).any() else (least, length)
        if least < seed:
            break
        (starts, a), (at, b) = runs(least)
        by_hash = np.argsort(b, kind="stable")
        at, b = at[by_hash].tolist(), b[by_hash]
        low, high = np.searchsorted(b, a), np.searchsorted(b, a, side="right").tolist()
        # All marks are at least this long, so one that touches a run covers one of its ends.
        following: dict[int, int] = {}
        for i, first, stop in zip(starts.tolist(), low.tolist(), high):
            if first == stop or marks[0][i] or marks[0][i + least - 1]:
                continue
            k = following.get(first, first)
            while k < stop and (marks[1][at[k]] or marks[1][at[k] + least - 1]):
                k += 1
            following[first] = k
            if k < stop:
                marks[0][i:i + least] = True
                marks[1][at[k]:at[k] + least] = True
                found.append((least, i, int(places[at[k]])))
        most = least - 1
    return found


class _Index:
    """The seeds of some items, all of the same seed length."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, sizes: np.ndarray, seed: int):
        self.ids, self.words, self.sizes, self.seed = ids, words, sizes, seed
        self.starts = np.cumsum(sizes) - sizes
        item = np.repeat(np.arange(len(ids)), sizes)
        hashes = window_hashes(words, seed)
        whole = np.flatnonzero(np.arange(len(hashes)) + seed <= (self.starts + sizes)[item[:len(hashes)]])
        self.seeds, own = np.unique(hashes[whole], return_inverse=True)
        order = np.argsort(own, kind="stable")
        self.posted = whole[order]
        self.item = item[self.posted].astype(np.int32)
        self.bounds = np.searchsorted(own[order], np.arange(len(self.seeds) + 1))

    def _reached(self, text: np.ndarray, seed: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """Pairs of text and item whose shared seeds reach over enough of the item; each text's seeds are given once."""
        times = self.bounds[seed + 1] - self.bounds[seed]
        total = np.cumsum(times)
        cuts = np.flatnonzero(np.diff(text)) + 1
        first = 0
        while first < len(text):
            taken = total[first - 1] if first else 0
            ends = np.append(cuts[cuts > first], len(text))
            last = int(ends[max(0, np.searchsorted(total[ends - 1], taken + INDEX_WORDS, side="right") - 1)])
            n = times[first:last]
            posting = np.repeat(self.bounds[seed[first:last]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            whose, item, place = np.repeat(text[first:last], n), self.item[posting], self.posted[posting]
            order = np.lexsort((place, whose))
            whose, item, place = whose[order], item[order], place[order]
            new = np.flatnonzero(np.concatenate([[True], (whose[1:] != whose[:-1]) | (item[1:] != item[:-1])]))
            own = np.minimum(np.diff(place, append=place[-1:] + self.seed), self.seed)
            own[np.append(new[1:] - 1, len(own) - 1)] = self.seed
            reach = np.add.reduceat(own, new)
            near = reach >= coverage * self.sizes[item[new]]
            yield from zip(whose[new][near].tolist(), item[new][near].tolist())
            first = last

    def matches(self, words: np.ndarray, offsets: np.ndarray, coverage: float) -> Iterator[tuple]:
        """Text, item and the columns of ``MATCHES`` after them, for all texts between ``offsets``."""
        hashes = window_hashes(words, self.seed)
        seed = np.searchsorted(self.seeds, hashes)
        at = np.flatnonzero(self.seeds[np.minimum(seed, len(self.seeds) - 1)] == hashes)
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + self.seed <= offsets[text + 1]
        at, text, seed = at[whole], text[whole], seed[at[whole]]
        order = np.lexsort((seed, text))
        at, text, seed = at[order], text[order], seed[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (seed[1:] != seed[:-1])])) if len(at) else at
        key = text[new] * len(self.seeds) + seed[new]
        ends = np.append(new[1:], len(at))
        for t, i in self._reached(text[new], seed[new], coverage):
            start, size = self.starts[i], int(self.sizes[i])
            item = self.words[start:start + size]
            own = np.unique(np.searchsorted(self.seeds, window_hashes(item, self.seed)))
            k = np.searchsorted(key, t * len(self.seeds) + own)
            k = k[key[np.minimum(k, len(key) - 1)] == t * len(self.seeds) + own]
            places = np.concatenate([at[new[j]:ends[j]] for j in k.tolist()])
            places = np.unique(places[:, None] + np.arange(self.seed))
            tiles = tile(item, words[places], places - offsets[t], self.seed)
            share = sum(n for n, _, _ in tiles) / size
            if share >= coverage:
                yield (t, int(self.ids[i]), share, len(tiles), tiles[0][0],
                       min(b for _, _, b in tiles), max(b + n for n, _, b in tiles) - 1)


def _indexes(items: list[tuple[int, str]], seed: int) -> list[_Index]:
    """All items that are long enough, by the length of their seeds, in parts of about ``INDEX_WORDS``."""
    ids = np.array([i for i, _ in items], dtype=np.int64)
    data, bounds = text_buffer(separate_words(pa.array([t for _, t in items], type=pa.string())))
    words, offsets = word_hashes(data, bounds, ALPHANUMERIC)
    sizes = np.diff(offsets)
    out = []
    for length in range(min(SHORTEST_ITEM, seed), seed + 1):
        chosen = np.flatnonzero(sizes >= seed if length == seed else sizes == length)
        part = np.cumsum(sizes[chosen]) // INDEX_WORDS
        for own in np.split(chosen, np.flatnonzero(np.diff(part)) + 1) if len(chosen) else ():
            out.append(_Index(ids[own], np.concatenate([words[offsets[i]:offsets[i + 1]] for i in own]), sizes[own], length))
    return out


def _tiler(items: list[tuple[int, str]], seed: int, coverage: float) -> Callable[[pa.Array], list[tuple]]:
    """A function from texts to their matches: text, item, and the columns of ``MATCHES`` after them."""
    indexes = _indexes(items, seed)

    def matches(texts: pa.Array) -> list[tuple]:
        data, bounds = text_buffer(separate_words(texts))
        rows = []
        for first, last in pieces(bounds) if indexes else ():
            words, offsets = word_hashes(data, bounds[first:last + 1], ALPHANUMERIC)
            for index in indexes:
                rows += [(first + row[0], *row[1:]) for row in index.matches(words, offsets, coverage)]
        return sorted(rows)
    return matches


def _passes(benchmark: DataFrame, seed: int, coverage: float) -> Iterator[Callable[[pa.Array], list[tuple]]]:
    """One tiler for each part of the benchmark of about ``PASS_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PASS_BYTES)
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).sort("item_id", "text").collect()
        yield _tiler([tuple(row) for row in own], seed, coverage)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, seed: int = SEED_WORDS, coverage: float = COVERAGE,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in tiles of ``seed`` words or more.

    Returns one row per document and item: coverage, the number of tiles, the
    longest one, and the first and last word of the document under a tile.
    Words are runs of letters and digits, in lower case, and single characters
    of scripts without spaces. Items of fewer than ``seed`` words are found
    whole. The benchmark is sent to the tasks in parts of ``PASS_BYTES`` at
    most, one pass over the documents each. Null and empty texts match nothing;
    items of fewer than ``SHORTEST_ITEM`` words and items without an id take no
    part; rows that repeat a document repeat its matches. An empty benchmark or
    table gives an empty result.
    """
    def rows_of(tiler: Callable[[pa.Array], list[tuple]]) -> DataFrame:
        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = tiler(batch.column(1))
                columns = [batch.column(0).take(pa.array([r[0] for r in rows], type=pa.int64()))]
                columns += [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(_TYPES, 1)]
                yield pa.RecordBatch.from_arrays(columns, names=_NAMES)
        return texts.mapInArrow(matches, MATCHES)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(F.col(text_col)).alias("text"))
    nothing = docs.sparkSession.createDataFrame([], MATCHES)
    return reduce(DataFrame.unionByName, [rows_of(tiler) for tiler in _passes(benchmark, seed, coverage)] or [nothing])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item, by the same seeds, tiles and coverage; nothing is shuffled.

    Null and empty texts stay, and so does every document if the benchmark is
    empty. Rows that repeat a document are kept or dropped alike.
    """
    def clean(tiler: Callable[[pa.Array], list[tuple]]) -> Column:
        @F.arrow_udf("boolean")
        def without_match(texts: pa.Array) -> pa.Array:
            flags = np.ones(len(texts), dtype=bool)
            flags[[row[0] for row in tiler(texts)]] = False
            return pa.array(flags)
        return without_match(F.lower(docs["text"]))

    return reduce(lambda kept, tiler: kept.filter(clean(tiler)), _passes(benchmark, SEED_WORDS, COVERAGE), docs)
