"""Score toxicity by weak supervision.

Many weak voters look at every document: lexicon entries (words and word
beginnings found to mark toxic texts) and patterns of writing. A generative
model of the votes, started from labelled documents and refined on all
unlabelled ones, estimates how often each voter speaks up in toxic and in clean
documents; the labelled ones show which voters repeat each other. The model's
posterior labels then train a linear classifier on the same evidence, which
scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.llm.shared import cut_lineage, held_out
from bastion.llm.wordhash import ALPHANUMERIC, pieces, stem_hashes, text_buffer

#: Labelled documents that the lexicon and the first estimates are learned from, at most.
LABELLED = 20_000
#: Distinct vote patterns that the classifier is fitted on, at most.
FITTED = 20_000
#: Entries of the lexicon, and the evidence (log-likelihood ratio) that an entry needs.
LEXICON, EVIDENCE = 256, 13.0
#: A word votes by itself and by its first bytes, which inflected forms share.
STEMS = (1 << 30, 4, 5, 6)
PATTERNS = (
    r"[A-Z]{4,} [A-Z]{4,}!",           # shouting
    r"[A-Za-z][*#@$]{2,}[A-Za-z]?\b",  # a masked swear word
    r"[!?]{3,}",                       # repeated exclamation
)
#: Correlation among toxic documents from which two voters repeat each other.
REPEATS = 0.5
ROUNDS = 6
THRESHOLD = 0.3


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For pieces of a batch: its first text, and the distinct (text, hash) pairs of words and stems."""
    data, bounds = text_buffer(texts)
    for low, high in pieces(bounds):
        hashes, offsets = stem_hashes(data, bounds[low:high + 1], ALPHANUMERIC, STEMS)
        text = np.repeat(np.arange(high - low), np.diff(offsets))
        yield low, np.tile(text, len(STEMS)), (hashes + np.arange(len(STEMS), dtype=np.uint64)[:, None]).ravel()


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents of each word and stem."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for low, text, hashes in _features(batch.column(0)):
            order = np.lexsort((text, hashes))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            text, hashes = text[new], hashes[new]
            found, where = np.unique(hashes, return_inverse=True)
            bad = np.bincount(where, toxic[low + text], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(bad), pa.array(np.bincount(where, minlength=len(found)) - bad)],
                names=["feature", "bad", "good"])


def _lexicon(labelled: DataFrame, bad: int, good: int) -> np.ndarray:
    """The words and stems with the strongest evidence for toxic documents, as sorted hashes."""
    counts = labelled.mapInArrow(_feature_counts, "feature long, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    rate = bad / (bad + good)
    n = F.col("bad") + F.col("good")
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / (n * rate))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - rate)))).otherwise(0.0))
    top = (counts.filter(F.col("bad") > 2 * rate * n).withColumn("evidence", evidence).filter(F.col("evidence") >= EVIDENCE)
           .orderBy(F.desc("evidence"), "feature").limit(LEXICON).collect())
    return np.sort(np.array([row["feature"] for row in top], dtype=np.int64).view(np.uint64))


def _voters(lexicon: np.ndarray):
    """A function from texts to the lexicon entries that each holds (two bytes each, in order)."""
    def votes(texts: pa.Array) -> pa.Array:
        out = [b""] * len(texts)
        for low, text, hashes in _features(texts) if len(lexicon) else ():
            at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
            hit = lexicon[at] == hashes
            found = np.unique(text[hit] * len(lexicon) + at[hit])
            for part in np.split(found, np.flatnonzero(np.diff(found // len(lexicon))) + 1) if len(found) else ():
                out[low + int(part[0] // len(lexicon))] = (part % len(lexicon)).astype(np.uint16).tobytes()
        return pa.array(out, pa.binary())
    return votes


def vote_matrix(entries: list[bytes], patterns: list[int], size: int) -> np.ndarray:
    """Votes as a matrix: one row per document, one column per lexicon entry and pattern."""
    votes = np.zeros((len(entries), size + len(PATTERNS)), dtype=np.float32)
    for row, held in zip(votes, entries):
        row[np.frombuffer(held, dtype=np.uint16)] = 1
    for i in range(len(PATTERNS)):
        votes[:, size + i] = np.array(patterns, dtype=np.int64) >> i & 1
    return votes


class LabelModel(NamedTuple):
    """How often each voter speaks up in toxic and clean documents, the toxic share, and each voter's own weight."""

    toxic: np.ndarray
    clean: np.ndarray
    share: float
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is toxic."""
        for_vote = self.weight * np.log(self.toxic / self.clean)
        against = self.weight * np.log((1 - self.toxic) / (1 - self.clean))
        odds = np.log(self.share / (1 - self.share)) + votes @ (for_vote - against) + against.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _own_weight(votes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Each voter's weight: voters that repeat each other (in toxic documents, these) share one vote."""
    total = max(1.0, times.sum())
    rates = times @ votes / total
    alike = votes.T @ (votes * times[:, None]) / total - np.outer(rates, rates)
    spread = np.sqrt(np.maximum(rates * (1 - rates), 1e-9))
    alike = alike / np.outer(spread, spread)
    return 1 / np.maximum(1, np.where(alike >= REPEATS, alike, 0).sum(axis=1))


def _model(sums: np.ndarray, weight: np.ndarray) -> LabelModel:
    """Estimates from the votes counted in toxic and clean documents; the last column counts the documents."""
    total = sums[:, -1] + 2
    rates = (sums[:, :-1] + 0.02) / total[:, None]
    return LabelModel(np.clip(rates[0], 1e-4, 1 - 1e-4), np.clip(rates[1], 1e-6, 1 - 1e-4), float(total[0] / total.sum()), weight)


def _count_votes(votes: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Votes (and documents, in the last column) by class, each document divided as ``toxic`` says."""
    votes = np.hstack([votes, np.ones((len(votes), 1), dtype=votes.dtype)]).astype(np.float64)
    return np.stack([(times * toxic) @ votes, (times * (1 - toxic)) @ votes])


def _expect(patterns: DataFrame, model: LabelModel, size: int) -> np.ndarray:
    """Votes in all documents, each counted as toxic as the model holds it to be."""
    width = size + len(PATTERNS) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width))
        for batch in batches:
            votes = vote_matrix(batch.column(0).to_pylist(), batch.column(1).to_pylist(), size)
            total += _count_votes(votes, model.posterior(votes), batch.column(2).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * width)), pa.array(total.ravel())], names=["cell", "value"])

    stats = np.zeros(2 * width)
    for cell, value in patterns.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        stats[cell] = value
    return stats.reshape(2, width)


def fit_linear(votes: np.ndarray, target: np.ndarray, times: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on soft labels, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (target - p)) - ridge * weights
        bend = x.T @ (x * (times * p * (1 - p))[:, None]) + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's probability of being toxic, learned from labels of documents that are not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD``
    on). Null and empty texts get the score of a text without any vote; repeated
    rows are scored alike. Without labels of both kinds every score is the share
    of toxic labels (0 if there are none). The lexicon is learned from
    ``LABELLED`` labelled documents at most, drawn by a hash of their id; the
    label model is refined on the votes of all documents that are not held out.
    """
    drawn = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().filter(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    drawn = cut_lineage(drawn.select(F.col("doc_id").alias("id"), "toxic"))
    shouts = F.lit(0)
    for i, pattern in enumerate(PATTERNS):
        shouts = shouts + F.when(F.col("text").rlike(pattern), 1 << i).otherwise(0)
    labelled = (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("id"))
                .select(F.lower("text").alias("text"), "toxic"))
    counts = {row["toxic"]: row["count"] for row in drawn.groupBy("toxic").count().collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    own = held_out(docs["doc_id"]).alias("held_out")
    if not bad or not good:
        share = F.lit(bad / max(1, bad + good))
        return docs.select("doc_id", own, share.alias("score"), (share >= THRESHOLD).cast("int").alias("predicted"))

    lexicon = _lexicon(labelled, bad, good)
    size = len(lexicon)
    entries = F.arrow_udf(_voters(lexicon), "binary")
    votes = cut_lineage(docs.select("doc_id", own, entries(F.lower("text")).alias("entries"), F.coalesce(shouts, F.lit(0)).alias("shouts")))

    known = (votes.join(F.broadcast(drawn), F.col("doc_id") == F.col("id")).groupBy("entries", "shouts", "toxic").count().collect())
    seen = vote_matrix([bytes(r["entries"]) for r in known], [r["shouts"] for r in known], size)
    toxic, times = np.array([r["toxic"] for r in known], dtype=float), np.array([r["count"] for r in known], dtype=float)
    weight = _own_weight(seen[toxic == 1], times[toxic == 1])
    counted = _count_votes(seen, toxic, times)
    model = _model(counted, weight)
    patterns = cut_lineage(votes.filter("not held_out").groupBy("entries", "shouts").agg(F.count("*").alias("n")))
    for _ in range(ROUNDS):
        model = _model(counted + _expect(patterns, model, size), weight)

    fitted = patterns.orderBy(F.xxhash64("entries", "shouts")).limit(FITTED).collect()
    chosen = vote_matrix([bytes(r["entries"]) for r in fitted], [r["shouts"] for r in fitted], size)
    weights = fit_linear(chosen, model.posterior(chosen), np.array([r["n"] for r in fitted], dtype=float))

    @F.arrow_udf("double")
    def score(entries: pa.Array, shouts: pa.Array) -> pa.Array:
        odds = vote_matrix(entries.to_pylist(), shouts.to_pylist(), size) @ weights[:-1] + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return (votes.select("doc_id", "held_out", score("entries", "shouts").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
