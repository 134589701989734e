"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent character n-grams, in order of
frequency. A document is ranked the same way and goes to the language whose
profile it is least out of place with: the sum, over the document's n-grams, of
how far each one's rank is from its rank in the profile.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bastion.llm.shared import held_out
from bastion.llm.wordhash import mix

UNDETERMINED = "und"
#: N-grams in a profile, of a language and of a document.
PROFILE_SIZE = 400
LONGEST = 3
#: Characters that are counted at once.
BLOCK = 1 << 20
#: Distinct n-grams a task holds before it passes their counts on.
HELD = 1 << 19
_CODE_BITS = np.uint64(44)
_CODE_MASK = np.uint64((1 << 44) - 1)
_PER_LENGTH = np.uint64(0x2545F4914F6CDD1D)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def _spaced(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one zero between words, and each character's text."""
    joined = "\n".join(texts).lower()
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    owner = np.cumsum(chars == 10) if len(texts) > 1 else np.zeros(len(chars), dtype=np.int64)
    chars = np.where(_letters()[chars], chars, 0)
    keep = np.ones(len(chars), dtype=bool)
    keep[1:] = (chars[1:] != 0) | (chars[:-1] != 0)
    return (np.concatenate([[0], chars[keep], [0]]).astype(np.uint64),
            np.concatenate([[0], owner[keep], [len(texts) - 1]]).astype(np.uint64))


def _codes(values: np.ndarray, n: int) -> np.ndarray:
    """Codes of n-grams given as numbers of 21 bits a character; the length tells " a" from "a"."""
    return (mix(values) + np.uint64(n) * _PER_LENGTH) & _CODE_MASK


def _count(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, n-gram code and count of every distinct n-gram within words (one edge may show)."""
    chars, owner = _spaced(texts)
    inner = chars != 0
    keys = []
    value = np.zeros(len(chars), dtype=np.uint64)
    for n in range(1, LONGEST + 1):
        value = value[:len(chars) - n + 1] * np.uint64(1 << 21) + chars[n - 1:]
        size = len(value)
        valid = inner[:size].copy() if n < 3 else inner[1:1 + size].copy()
        if n == 2:
            valid |= inner[1:1 + size]
        for i in range(2, n - 1):
            valid &= inner[i:i + size]
        code = _codes(value[valid], n)
        whose = owner[(1 if n > 1 else 0):][:size][valid] if n != 2 else np.where(inner[:size], owner[:size], owner[1:1 + size])[valid]
        keys.append((whose << _CODE_BITS) | code)
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (found >> _CODE_BITS).astype(np.int64), found & _CODE_MASK, counts


def _blocks(texts: list[str]) -> Iterator[list[int]]:
    """Numbers of consecutive texts that together have about ``BLOCK`` characters."""
    part, size = [], 0
    for i, text in enumerate(texts):
        if part and size + len(text) > BLOCK:
            yield part
            part, size = [], 0
        part.append(i)
        size += len(text) + 1
    if part:
        yield part


def _long_count(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes and counts of one text, counted in blocks that end between words where they can."""
    codes, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    at = 0
    while at < len(text):
        end = min(at + BLOCK, len(text))
        if end < len(text):
            cut = max(text.rfind(" ", at, end), text.rfind("\n", at, end))
            end = cut if cut > at else end
        _, more, n = _count([text[at:end].replace("\n", " ")])
        codes, counts = _merge(codes, counts, more, n)
        at = end
    return codes, counts


def _merge(codes: np.ndarray, counts: np.ndarray, more: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate([codes, more]), return_inverse=True)
    return found, np.bincount(where, np.concatenate([counts, n]), len(found)).astype(np.int64)


def _text_counts(texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: their numbers, and the text, code and count of each n-gram."""
    for part in _blocks(texts):
        if len(part) == 1 and len(texts[part[0]]) > BLOCK:
            codes, counts = _long_count(texts[part[0]])
            yield part, np.zeros(len(codes), dtype=np.int64), codes, counts
        else:
            yield part, *_count([texts[i].replace("\n", " ") for i in part])


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up n-gram counts by language within a task."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, (codes, counts) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
                names=["lang", "code", "n"])
        held.clear()

    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        texts = batch.column(0)
        for lang in sorted(set(langs)):
            own = texts.filter(pa.array(langs == lang)).to_pylist()
            for _, _, codes, counts in _text_counts(own):
                held[lang] = _merge(*held.get(lang, (codes[:0], counts[:0])), codes, counts)
        if sum(len(codes) for codes, _ in held.values()) > HELD:
            yield from flush()
    yield from flush()


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """The ``PROFILE_SIZE`` most frequent n-grams (as codes) of each language, most frequent first.

    Counts cover every given text with a language. The result has a fixed
    number of entries per language, so it is small enough for the driver.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (known.mapInArrow(_language_counts, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "place", "code").collect()):
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def _judge(profiles: dict[str, list[int]]) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the nearest language and how clearly it is the nearest."""
    names = sorted(profiles)
    codes = np.array(sorted({c for p in profiles.values() for c in p}), dtype=np.uint64)
    ranks = np.full((len(codes) + 1, max(1, len(names))), PROFILE_SIZE, dtype=np.int32)
    for column, name in enumerate(names):
        ranks[np.searchsorted(codes, np.array(profiles[name], dtype=np.uint64)), column] = np.arange(len(profiles[name]))

    def judge(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for part, owner, code, count in _text_counts(texts) if names else ():
            if not len(code):
                continue
            order = np.lexsort((code, -count, owner))
            owner, code = owner[order], code[order]
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
            top = place < PROFILE_SIZE
            owner, code, place = owner[top], code[top], place[top]
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            at = np.where(codes[at] == code, at, len(codes))
            known = ranks[at]
            apart = np.where(known == PROFILE_SIZE, PROFILE_SIZE, np.abs(known - place[:, None]))
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            distance = np.add.reduceat(apart, first, axis=0, dtype=np.int64)
            best = distance.argmin(axis=1)
            near = np.sort(distance, axis=1)
            rival = near[:, 1] if len(names) > 1 else PROFILE_SIZE * np.diff(np.append(first, len(owner)))
            clear = 1 - near[:, 0] / np.maximum(rival, 1)
            for text, lang, score in zip(owner[first], best, clear):
                langs[part[text]], scores[part[text]] = names[lang], score
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])
    return judge


def identify(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text"):
    """A struct column for ``docs``: ``lang_pred`` and ``score``.

    The score is 0 if two languages are equally near and 1 if the document is
    not out of place at all; of equally near languages the first by name wins.
    Texts that are null or have no letter, and all texts if no profile was
    learned, get ``und`` and 0.
    """
    judge = _judge(profiles)

    @F.arrow_udf("lang_pred string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        return judge(texts)
    return nearest(docs[text_col])


def document_languages(docs: DataFrame) -> DataFrame:
    """Every document's language, by profiles learned from the documents that are not held out.

    Returns doc_id, held_out, lang_pred and score. Repeated rows are judged
    alike, each on its own.
    """
    profiles = learn_profiles(docs.filter(~held_out(docs["doc_id"])))
    return (docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), identify(docs, profiles).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose text is in some language; those without a letter go, also if no profile was learned.

    Null and empty texts go too; rows that repeat a document are kept or dropped
    alike. An empty table gives an empty result.
    """
    profiles = learn_profiles(docs.filter(~held_out(docs["doc_id"])))
    if not profiles:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(identify(docs, profiles)["lang_pred"] != UNDETERMINED)
