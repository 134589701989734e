"""Tiles against a search of all pairs of places. All texts and items are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from bastion.llm import decontaminate


def plain_tiles(item, text, seed):
    """The longest common run without marks, found by trying all places, again and again."""
    marks, found = (set(), set()), []
    while True:
        best = (seed - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and i + n not in marks[0] and j + n not in marks[1]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < seed:
            return found
        marks[0].update(range(i, i + n))
        marks[1].update(range(j, j + n))
        found.append(best)


def test_tiles_match_a_search_of_all_places():
    draw = np.random.RandomState(3)
    for _ in range(300):
        values = draw.randint(1, 1 << 62, draw.randint(1, 5)).astype(np.uint64)
        item, text = values[draw.randint(0, len(values), draw.randint(1, 25))], values[draw.randint(0, len(values), draw.randint(1, 30))]
        assert decontaminate.tile(item, text, np.arange(len(text)), 3) == plain_tiles(item.tolist(), text.tolist(), 3)


def test_matches_equal_plain_tiling(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [[draw.choice(vocabulary) for _ in range(draw.randint(1, 25))] for _ in range(40)] + [["w1"] * 12]
    texts = []
    for _ in range(150):
        parts = [draw.choice(vocabulary) for _ in range(draw.randint(0, 8))]
        for _ in range(draw.randint(0, 2)):
            item = draw.choice(items)
            cut = draw.randint(0, len(item))
            parts += item[cut:] + ([draw.choice(vocabulary)] if draw.random() < 0.5 else []) + item[:cut]
        texts.append(parts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            tiles = plain_tiles(item, text, min(5, len(item))) if len(item) >= 3 else []
            if sum(n for n, _, _ in tiles) >= 0.6 * len(item) and tiles:
                expected[d, i] = (len(tiles), tiles[0][0])
    assert {k: (r["tiles"], r["longest_tile"]) for k, r in found.items()} == expected and expected
    clean = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in expected}


def test_short_and_unspaced_items_are_found(spark):
    rows = [(1, "Name the four largest moons, please."), (2, "他说：「水在什么温度下会沸腾？」然后走了。"), (3, "水は何度で沸騰しますか。"),
            (4, "水在北方的冬天会结冰，人们在上面走。"), (5, "the four moons are large")]
    items = [(7, "Largest moons, please!"), (8, "水在什么温度下会沸腾"), (9, "please")]
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 7), (2, 8)]


def test_memory_stays_bounded_when_items_share_a_phrase_that_a_text_repeats():
    opening = "which of the following is"
    items = [(i, f"{opening} a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i}") for i in range(10_000)]
    tiler = decontaminate._tiler(items, 5, 0.6)
    text = f"{opening} x " * 60_000 + items[77][1]
    tracemalloc.start()
    found = tiler(pa.array([text, None]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row[:3] for row in found] == [(0, 77, 1.0)]
    assert peak < 300 << 20
