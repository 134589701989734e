"""Line rules and counts against plain loops. All texts are made up."""

import random
import re

import pytest

from bastion.llm import lines

PROSE = "The river was high that spring, and nobody crossed it before May."


@pytest.mark.parametrize("line, rule", [
    ("Home | Products | About us | Contact", "navigation"),
    ("Start » Garden » Tools", "navigation"),
    ("All rights reserved.", "boilerplate"),
    ("This site uses cookies. See our privacy policy.", "boilerplate"),
    ("BUY!! NOW!! CHEAP!!", "punctuation"),
    ("* * * * *", "punctuation"),
    (PROSE, None),
    (PROSE + " " + PROSE + " She asked whether all rights reserved by the old lease still held.", None),
    ("Either/or: a | b means one of both, as every reader of this long and patient chapter on notation will surely know by now.", None),
    ("", None),
])
def test_each_line_is_judged_on_its_own(line, rule):
    fault = lines.line_fault(line)
    assert (None if fault is None else lines.RULES[fault]) == rule


def counted(text):
    """The counts by their definitions, one word at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    own = [ln for ln in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", ln)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(ln in own[:i] for i, ln in enumerate(own)), len(inside))


def test_counts_match_their_definitions(spark):
    draw = random.Random(2)
    parts = ["a", "b", "é日", "c d", "#*", "\n", "\n", "\r\n", "\t", "x|y"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "\n\n", "q " * 20_000, PROSE, f"{PROSE}\nHome | News | Shop | Help | Jobs | Press | Blog | Log in | Search | Map | Legal | Feeds"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, judged string, kept int").repartition(3)
    found = {r["doc_id"]: r for r in lines.line_report(docs).collect()}
    for i, text in enumerate(texts):
        if len(text or "") < 10_000:
            expected = counted(text)
            assert tuple(found[i])[1:6] == expected, text
            assert found[i]["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
            assert found[i]["kept"] <= (not found[i]["base_failed"])
    assert found[203]["n_repeat_words"] == 20_000 and found[204]["kept"] and not found[205]["kept"]
    assert lines.line_report(docs.limit(0)).count() == 0


def test_kept_texts_lose_only_their_bad_lines(spark):
    more = "Then it fell, and the ferry ran again until the first frost."
    docs = spark.createDataFrame([(1, f"Home | News | Shop\n{PROSE}\n\n{more}\nAll rights reserved.", 7), (2, "short", 8), (None, None, 9)],
                                 "doc_id long, text string, judged int")
    assert [tuple(r) for r in lines.keep_clean_texts(docs).collect()] == [(1, f"{PROSE}\n\n{more}", 7)]
    assert lines.keep_clean_texts(docs.limit(0)).columns == docs.columns
