"""Periodic runs against a search over all periods. All texts are made up."""

import hashlib
import random

from bastion.llm import periodic


def all_runs(words):
    """Every run as (start, length, period), by following each period along the text."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(12, 2 * q) and not any(
                    all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def fibonacci_word(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def test_runs_match_a_search_over_all_periods(spark):
    draw = random.Random(5)
    texts = [fibonacci_word(150), ["ab"[i.bit_count() % 2] for i in range(200)], ["é"] * 40, ["a", "b", "c"] * 9, ["x"] * 12, ["x"] * 11]
    for _ in range(150):
        words = [draw.choice("abcd"[:draw.randint(1, 4)]) for _ in range(draw.randint(0, 50))]
        at = draw.randint(0, len(words))
        texts.append(words[:at] + (words[at:at + draw.randint(1, 9)] * 9)[:50] + words[at:])
    rows = [(i, "\n ".join(t), 1, "x") for i, t in enumerate(texts)] + [(None, None, 1, "x"), (900, " \t", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic.find_runs(docs).collect()}
    summary = {r["doc_id"]: r for r in periodic.run_summary(periodic.find_runs(docs)).collect()}
    assert len(found) == len(summary) == len(rows)
    for i, words in enumerate(texts):
        runs = all_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, words
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i]["collapsed"] == kept and found[i]["n_words"] == len(words)
        longest = min(((-n, s, p) for s, n, p in runs), default=None)
        expected = (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if longest else (None,) * 4
        assert tuple(summary[i])[1:6] == (len(runs), *expected)
        assert summary[i]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert summary[i]["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert found[None]["runs"] == found[900]["runs"] == [] and found[900]["collapsed"] == ""
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_long_texts_of_one_word_are_one_run(spark):
    docs = spark.createDataFrame([(1, "ha " * 200_000)], "doc_id long, text string")
    row = periodic.find_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 200_000, 1)] and row["collapsed"] == "ha"
