"""Token counts of documents of any length.

A huge document is encoded in chunks that overlap. Inside the overlap both
encodings must share a token boundary where no tokenizer state crosses: behind a
letter or digit that neither a letter nor a digit follows, where a new pre-token
starts whatever stands to the left. The chunks are spliced there. If an overlap
has no such place, it is widened until it has.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of its first overlap with the one before.
CHUNK, OVERLAP = 50_000, 200
#: Tokens that a document should not exceed.
LIMIT = 512

_STABLE = re.compile(r"(?<=[^\W_])(?=[\W_])")


def read_bytes(path: str) -> bytes:
    """A tokenizer file, read where the query is planned; tasks get its content."""
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Byte-level BPE with each token's length in bytes."""

    def __init__(self, ranks: bytes, vocabulary: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}
        self.any_length = Tokenizer.from_str(vocabulary.decode())
        self.fast = tiktoken.Encoding("counting", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
        self.sizes = np.zeros(1 + max([*merges.values(), *special.values()]), dtype=np.int64)
        for token, i in [*merges.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)

    def encode(self, text: str) -> list[int]:
        """Token ids, special strings taken as special tokens.

        The faster library fails on runs of over a million blanks, so a stretch
        that cannot be cut into chunks goes to the other one.
        """
        if len(text) > 2 * CHUNK:
            return self.any_length.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")

    def ends(self, ids: list[int]) -> np.ndarray:
        """Byte offset of the end of each token."""
        return np.cumsum(self.sizes[ids])


def count_tokens(text: str, encoder: Encoder, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of one text; texts longer than ``chunk`` are encoded in overlapping chunks."""
    if len(text) <= chunk:
        return len(encoder.encode(text))
    total, begin, end = 0, 0, chunk
    ids = encoder.encode(text[:end])
    while end < len(text):
        stop, width, splice = min(end + chunk, len(text)), overlap, None
        while splice is None and width < end - begin:
            start = end - width
            if _STABLE.search(text, start + 1, end - 1):
                more = encoder.encode(text[start:stop])
                splice = _common_boundary(text, begin, start, end, encoder.ends(ids), encoder.ends(more))
            width *= 2
        if splice is None:  # no stable place in all of the chunk: go on with one twice as long
            end = min(2 * end - begin, len(text))
            ids = encoder.encode(text[begin:end])
            continue
        place, left, right = splice
        total += left
        ids, begin, end = more[right:], place, stop
    return total + len(ids)


def _common_boundary(text: str, begin: int, start: int, end: int, left: np.ndarray,
                     right: np.ndarray) -> tuple[int, int, int] | None:
    """A stable place where both encodings have a boundary, and the tokens before it in each."""
    ahead = len(text[begin:start].encode())
    for match in _STABLE.finditer(text, start + 1, end - 1):
        inside = len(text[start:match.start()].encode())
        a, b = np.searchsorted(left, ahead + inside), np.searchsorted(right, inside)
        if a < len(left) and b < len(right) and left[a] == ahead + inside and right[b] == inside:
            return match.start(), int(a) + 1, int(b) + 1
    return None


def _counter(ranks: bytes, vocabulary: bytes) -> Callable[[pa.Array], pa.Array]:
    made: list[Encoder] = []

    def count(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Encoder(ranks, vocabulary))
        return pa.array([count_tokens(t.as_py() or "", made[0]) for t in texts], type=pa.int64())
    return count


def token_counts(docs: DataFrame, tokenizer_dir: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every document's text.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens). No begin or end tokens are counted. A null text counts as empty;
    repeated rows are counted alike; an empty table gives an empty result.
    ``tokenizer_dir`` holds byte_bpe_50k.json and the same vocabulary as ranks.
    """
    count = _counter(read_bytes(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"), read_bytes(f"{tokenizer_dir}/byte_bpe_50k.json"))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return count(texts)

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens(docs["text"]).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
