"""Group spelling variants: words that differ by one letter from a much more frequent word.

Every word is closed with an end mark and rotated. Two words that differ in one
letter, or by one letter more or less, have a rotation in common if that letter
is moved to its end and skipped. Sorted by what stands before it, the rotations
fall into groups of words near each other. A group has at most one word for each
letter of the alphabet and one without, and a word's count of near words and its
best one are taken from the group's counts, so no pairs are written.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bastion.llm.shared import cut_lineage

#: Letters of words: a to z (A to Z count as these) and the Latin-1 letters.
LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times as frequent as a word its form is at least.
RATIO = 5
#: Distinct words that a task holds before it passes their counts on.
HELD = 1 << 17
#: Closes a word; no word holds it.
END = "\x00"


def _count_words(least_length: int):
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    held.update(pattern.findall(text.as_py().encode().lower().decode()))
                if len(held) > HELD:
                    yield passed_on()
        yield passed_on()
    return count


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word (longest run of letters) of at least these lengths and counts, with its count ``n`` over all texts."""
    counts = docs.select(text_col).mapInArrow(_count_words(least_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _rotations(word: Column) -> Column:
    """For each place in a word: what follows it, the end mark and what comes before it, first whole, then with one letter skipped."""
    places = F.sequence(F.lit(0), F.length(word))

    def rotated(i: Column, skipped: int) -> Column:
        return F.concat(F.substr(word, i + 1 + skipped), F.lit(END), F.left(word, i))

    return F.concat(
        F.transform(places, lambda i: F.struct(rotated(i, 0).alias("key"), F.lit(None).cast("string").alias("skipped"))),
        F.transform(F.slice(places, 1, F.length(word)),
                    lambda i: F.struct(rotated(i, 1).alias("key"), F.substr(word, i + 1, F.lit(1)).alias("skipped"))))


def near_words(words: DataFrame) -> DataFrame:
    """For ``words`` (word, n): how many others differ by one letter inserted, deleted or replaced, and the most frequent of them.

    Returns word, n, n_near, near and near_n; of equally frequent near words the
    first in code-point order. Words without a near word are left out.
    """
    rotations = words.select("word", "n", F.inline(_rotations(F.col("word"))))
    group = Window.partitionBy("key").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A letter inserted into a row of the same letter gives one word from several places; only the first place counts.
    first_place = F.col("skipped") != F.right("key", F.lit(1))
    entry = F.struct("word", "n")
    shared = (rotations.withColumn("entries", F.count("*").over(group)).withColumn("letters", F.count("skipped").over(group))
              .withColumn("longer", F.count(F.when(first_place, 1)).over(group))
              .withColumn("top", F.first(entry).over(group)).withColumn("second", F.nth_value(entry, 2).over(group))
              .filter("entries > 1"))
    near = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(first_place, F.col("entries") - F.col("letters")).otherwise(0)
    count = F.when(F.col("skipped").isNull(), F.col("longer")).otherwise(F.col("letters") - 1 + shorter)
    best = F.min(F.struct((-near["n"]).alias("n"), near["word"].alias("word")))
    return (shared.groupBy("word", "n").agg(F.sum(count).alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """For each word with a form, the last of its chain of forms; the known part of a chain doubles each time."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every frequent word with the word that it is probably a variant of.

    Returns word, form (its most frequent near word, if that is at least
    ``RATIO`` times as frequent, else null), root (the last form reached from
    form to form; the word itself without a form), n, n_near (near words) and
    form_n. Null and empty texts have no words, repeated rows count each time,
    and an empty table gives an empty result.
    """
    words = cut_lineage(word_counts(docs, text_col))
    near = near_words(words).drop("n")
    found = cut_lineage(words.join(near, "word", "left")
                        .withColumn("form", F.when(F.col("near_n") >= RATIO * F.col("n"), F.col("near"))))
    forms = found.filter("form is not null")
    most = forms.agg(F.max("near_n")).first()[0] or 1
    # Each form is RATIO times as frequent as the one before, which bounds the chain.
    roots = _last_forms(forms, int(math.log(most, RATIO)))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n"))
