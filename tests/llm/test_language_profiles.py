"""Language profiles and out-of-place distances against plain Python. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from bastion.llm import language
from bastion.llm.shared import held_out


def grams(text):
    """All n-grams of up to three characters within each word, whose edges show as a blank."""
    out = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        out.update(word)
        padded = f" {word} "
        out.update(padded[i:i + 2] for i in range(len(padded) - 1))
        out.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return out


def code(gram):
    value = 0
    for c in gram:
        value = value << 21 | (0 if c == " " else ord(c))
    return int(language._codes(np.array([value], dtype=np.uint64), len(gram))[0])


def ranked(counts):
    return [g for _, _, g in sorted((-n, code(g), g) for g, n in counts.items())][:language.PROFILE_SIZE]


def test_each_ngram_has_a_code_of_its_own():
    for text in ("ab", "ac b a", "Über die Brücke, naïve façade"):
        _, codes, counts = language._count([text])
        assert dict(zip(codes.tolist(), counts.tolist())) == {code(g): n for g, n in grams(text).items()}


def test_languages_and_scores_equal_a_plain_computation(spark):
    draw = random.Random(8)
    letters = {"one": "abcdeé", "two": "defghß", "three": "acegik"}
    rows = [(i, " ".join("".join(draw.choice(letters[lang]) for _ in range(draw.randint(1, 7))) for _ in range(draw.randint(1, 40))), lang)
            for i, lang in enumerate(draw.choice(list(letters)) for _ in range(150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    unseen = {r["doc_id"] for r in docs.filter(held_out(docs["doc_id"])).collect()}
    profiles = {lang: {g: k for k, g in enumerate(ranked(sum((grams(t) for i, t, own in rows if own == lang and i not in unseen), Counter())))}
                for lang in letters}
    found = {r["doc_id"]: r for r in language.document_languages(docs).collect()}
    for i, text, _ in rows:
        own = ranked(grams(text))
        distance = {lang: sum(abs(k - profile[g]) if g in profile else language.PROFILE_SIZE for k, g in enumerate(own))
                    for lang, profile in profiles.items()}
        (near, lang), (second, _) = sorted((d, name) for name, d in distance.items())[:2]
        assert (found[i]["lang_pred"], found[i]["held_out"]) == (lang, i in unseen)
        assert abs(found[i]["score"] - (1 - near / max(second, 1))) < 1e-12
