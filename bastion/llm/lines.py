"""Clean texts line by line, and reject those that lose too much.

Every line is judged by its own rules: is it navigation, boilerplate, or mostly
punctuation? Failing lines are removed. A text is rejected if too few of its
characters stay, or if the whole of it is very short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.llm.shared import WHITE_SPACE
from bastion.llm.wordhash import pieces, text_buffer, window_hashes, word_hashes

#: Share of a text's characters in words that its good lines must hold.
LEAST_KEPT = 0.5
#: Words that a text has at least, and words of a repeated passage.
LEAST_WORDS, REPEATED_WORDS = 10, 5
#: Hundredths of a text's words that may stand in repeated passages.
MOST_REPEATED = 20
SYMBOLS = "#*$%&|<>"

#: Marks between the entries of a menu, and how many words an entry has at most on average.
MENU_MARKS = re.compile(r"[|»›•·→]|\s[>/]\s")
MENU_ENTRY_WORDS = 4
#: Phrases of legal notices, licences and page furniture.
BOILERPLATE = re.compile(
    r"all rights reserved|copyright ©|© ?\d{4}|licensed under|released under the|general public license"
    r"|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|uses cookies|enable javascript"
    r"|subscribe to our|sign up for our|click here|back to top|skip to content|share on (?:facebook|twitter)", re.IGNORECASE)
#: A line with more words than this is prose, even if it has such a phrase.
BOILERPLATE_WORDS = 25
#: Two or more marks in a row that prose does not use at the end of a word, and the share of words that may have them.
DECORATION = re.compile(r"(?:[!?]{2,}|[#*$%&=~_^+<>-]{2,})(?=\s|$)")
MOST_DECORATED = 0.3

RULES = ("navigation", "boilerplate", "punctuation")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JUDGED = ", ".join([f"{name} long" for name in _COUNTS] + [f"{rule}_lines int" for rule in RULES] + ["kept_chars long", "cleaned string"])


def line_fault(line: str) -> int | None:
    """The number of the first rule in ``RULES`` that a line breaks; lines without a word break none."""
    n_words = len(line.split())
    if not n_words:
        return None
    marks = len(MENU_MARKS.findall(line))
    if marks >= 2 and n_words <= MENU_ENTRY_WORDS * (marks + 1) + marks:
        return 0
    if n_words <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return 1
    if not any(c.isalnum() for c in line) or len(DECORATION.findall(line)) > MOST_DECORATED * n_words:
        return 2
    return None


def _word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, WHITE_SPACE))


def _repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, its words within passages of ``REPEATED_WORDS`` that it has more than once."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    hashes = window_hashes(words, REPEATED_WORDS)
    at = np.flatnonzero(np.arange(len(hashes)) + REPEATED_WORDS <= offsets[text[:len(hashes)] + 1])
    order = at[np.lexsort((hashes[at], text[at]))]
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    inside = np.zeros(len(words), dtype=bool)
    for i in range(REPEATED_WORDS):
        inside[again + i] = True
    return np.bincount(text[inside], minlength=len(offsets) - 1)


def _clean(text: str) -> tuple[int, list[int], int, str]:
    """Lines equal to an earlier one, lines that break each rule, characters in words that stay, and the text of the lines that stay."""
    kept, faults, seen, repeated = [], [0] * len(RULES), set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            repeated += line in seen
            seen.add(line)
        fault = line_fault(line)
        if fault is None:
            kept.append(line)
        else:
            faults[fault] += 1
    cleaned = "\n".join(kept)
    return repeated, faults, _word_chars(cleaned), cleaned


def _judge(texts: pa.Array) -> pa.Array:
    """The columns of ``JUDGED`` for each text."""
    data, bounds = text_buffer(texts)
    sizes, repeats = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high in pieces(bounds):
        words, offsets = word_hashes(data, bounds[low:high + 1])
        sizes.append(np.diff(offsets))
        repeats.append(_repeated_words(words, offsets))
    rows = []
    for text in texts:
        text = text.as_py() or ""
        repeated, faults, kept, cleaned = _clean(text)
        rows.append((_word_chars(text), sum(map(text.count, SYMBOLS)), repeated, *faults, kept, cleaned))
    chars, symbols, repeated, *others = zip(*rows) if rows else [()] * (5 + len(RULES))
    columns = [np.concatenate(sizes), chars, symbols, repeated, np.concatenate(repeats), *others]
    fields = [field.split() for field in JUDGED.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.StructArray.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def judge_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as a struct ``doc`` and what its lines say of it as a struct ``judged``.

    ``judged`` has counts, the text without its bad lines (``cleaned``) and
    whether it is worth keeping. The counts are n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (equal to an earlier line), n_repeat_words (in passages of
    ``REPEATED_WORDS`` that the text has more than once), one for the lines
    that break each of ``RULES``, and kept_chars. ``base_failed`` marks texts
    that are short or repeat themselves; ``kept`` those that are not, and keep
    at least ``LEAST_KEPT`` of their characters. Null and empty texts have no
    words and fail. Repeated rows are judged alike; an empty table stays empty.
    """
    judge = F.arrow_udf(_judge, JUDGED)
    found = docs.select(F.struct("*").alias("doc"), judge(F.col(text_col)).alias("judged"))
    words, repeated = F.col("judged.n_words"), F.col("judged.n_repeat_words")
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)
    kept = ~failed & (F.col("judged.kept_chars") >= LEAST_KEPT * F.col("judged.word_chars"))
    return found.withColumn("judged", F.col("judged").withField("base_failed", failed).withField("kept", kept))


def keep_clean_texts(docs: DataFrame) -> DataFrame:
    """Documents worth keeping, without their bad lines; the columns stay as they are."""
    return judge_lines(docs).filter("judged.kept").select(F.col("doc").withField("text", F.col("judged.cleaned")).alias("doc")).select("doc.*")


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, ``base_failed`` and ``kept``, without the text."""
    return judge_lines(docs.select("doc_id", "text")).select("doc.doc_id", "judged.*").drop("cleaned")
