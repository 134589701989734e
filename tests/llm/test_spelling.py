"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
from collections import Counter

from bastion.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    base = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "baaaaaa"]
    counts = Counter({w: draw.choice([1, 4, 5, 6, 30, 200, 1200]) for w in base})
    counts |= {"cccccc": 5, "ccccccc": 30, "cccccccc": 200}
    texts = []
    for word, n in counts.items():
        texts += [f"{word.upper() if n == 6 and word.isascii() else word}, "] * n
    draw.shuffle(texts)
    rows = [("1".join(texts[i:i + 50]),) for i in range(0, len(texts), 50)] + [(None,), ("",), ("kurz ab",)]
    found = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string").repartition(3)).collect()}
    known = {w: n for w, n in counts.items() if n >= 5}
    assert set(found) == set(known)
    forms = {}
    for word, n in known.items():
        near = sorted((-m, other) for other, m in known.items() if one_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        forms[word] = form
        assert (found[word]["n"], found[word]["n_near"], found[word]["form"]) == (n, len(near), form), word
        assert found[word]["form_n"] == (known[form] if form else None)
    for word in known:
        last = word
        while forms[last]:
            last = forms[last]
        assert found[word]["root"] == last
    assert any(forms[f] for f in forms.values() if f)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string, word string, n int")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None, "x", 1)], "text string, word string, n int")).count() == 0
