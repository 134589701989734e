"""Words of a text column as arrays of 64-bit hashes.

Arrow hands a batch of texts over as one byte buffer. The functions here find
the words in that buffer and hash them with array operations, so no Python
object is made per word. Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: space and the control characters tab to carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
#: Texts are taken in pieces of about this many bytes, which bounds the arrays below.
PIECE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.RandomState(20).randint(1, 1 << 62, 256).astype(np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """256 flags: whether a byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words of anything but white space.
PLAIN = byte_table(SEPARATORS)
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value; equal values stay equal."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(29))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends (n + 1 offsets); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data if data is not None else b"", dtype=np.uint8), bounds


def pieces(bounds: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, PIECE_BYTES + 2)
_INVERSES = _powers(_INVERSE, PIECE_BYTES + 2)


def _hash_run(data: np.ndarray, edges: np.ndarray, table: np.ndarray, longest: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word of ``data`` and its hashes, one row per length; ``edges`` are positions where a text begins."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = table[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = edges[(edges > 0) & (edges < n)]
    joined = edges[inside[edges + 1] & inside[edges]]
    begins[joined] = True
    ends[joined] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    powers, inverses = (_POWERS, _INVERSES) if n < len(_POWERS) else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=sums[1:])
    return starts, np.stack([mix((sums[np.minimum(stops, starts + size)] - sums[starts]) * inverses[starts]) for size in longest])


def word_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts within ``bounds``, and n + 1 offsets of each text's words."""
    hashes, offsets = stem_hashes(data, bounds, table, (len(data),))
    return hashes[0], offsets


def stem_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray,
                longest: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word's first bytes, a row for each number of bytes in ``longest``, and the texts' word offsets.

    A very long text is hashed in runs that end at a separator, so the working
    arrays stay near ``PIECE_BYTES`` however long the text is.
    """
    begin, end = int(bounds[0]), int(bounds[-1])
    starts, hashes = [], []
    at = begin
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        while stop < end:
            gaps = np.flatnonzero(~table[data[stop:stop + PIECE_BYTES]])
            if len(gaps):
                stop += int(gaps[0])
                break
            stop = min(stop + PIECE_BYTES, end)
        s, h = _hash_run(data[at:stop], bounds - at, table, longest)
        starts.append(s + at)
        hashes.append(h)
        at = stop
    if not starts:
        return np.zeros((len(longest), 0), dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes, axis=1), np.searchsorted(np.concatenate(starts), bounds)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words; entry i starts at word i."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + words[i:i + len(total)]
    return mix(total)


class RunHashes:
    """Rolling hashes of any run of ``words``, each from two sums over the words before its ends."""

    def __init__(self, words: np.ndarray):
        self._inverses = _powers(_INVERSE, len(words) + 1)
        self._sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * _powers(_BASE, len(words)), out=self._sums[1:])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each start on."""
        return mix((self._sums[starts + length] - self._sums[starts]) * self._inverses[starts])
