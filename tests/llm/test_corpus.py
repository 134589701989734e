"""Corpus operators against brute-force versions and odd rows. All texts, labels and credentials here are made up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bastion.llm import (decontaminate, language, mixing, neighbours, queries, secrets, simhash, substrings, tokens,
                         toxicity, urls)

DOCS = "doc_id long, text string, lang string, source string, score string, id string"
random.seed(7)


def words(n, alphabet="abcd"):
    return " ".join(random.choice(alphabet) * random.randint(1, 3) for _ in range(n))


LONG = words(30_000)
ODD_TEXTS = [None, "", " \t\n", "a", "é " * 30, LONG, LONG, "x" * 100_000, "\x00 \x1f", "ÀÉ日本 ß"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated rows, with extra columns whose names clash with results."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", "x", "y") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "a b c", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not (m >> i & 1) and not (m >> j & 1) for m in masks) for i in range(64) for j in range(64))


def test_near_copies_form_the_groups_of_all_close_pairs(spark, odd, empty):
    base = [words(60) for _ in range(30)]
    texts = base + [t + " " + words(1) for t in base] + base[:5] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(simhash.duplicate_groups(docs))
    prints = [simhash.text_fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if ((p ^ q) & (2**64 - 1)).bit_count() <= 2) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert found[len(texts) - len(ODD_TEXTS)]["fingerprint"] == "0" * 16
    assert simhash.duplicate_groups(odd).count() == odd.count()
    assert simhash.duplicate_groups(empty).count() == 0
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns and {0, 3, 5} <= {r["doc_id"] for r in kept.collect()} and kept.count() < odd.count()
    again = spark.createDataFrame([(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "a b c d", "y"), (None, "q", "z"), (None, "q", "z")],
                                  "doc_id long, text string, copy string")
    assert sorted(r["copy"] for r in simhash.keep_one_of_each(again).collect()) == ["x", "z"]


def test_fingerprint_counts_each_shingle():
    h = simhash.xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint("A\tb", 3) & (2**64 - 1) == h


def test_languages_are_told_apart(spark, odd, empty):
    rows = [(i, words(20, "abc" if i % 2 else "xyzä"), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = by_id(language.document_languages(docs))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.document_languages(odd).count() == odd.count()
    assert language.document_languages(empty).count() == 0
    assert {r["doc_id"] for r in language.keep_known_language(docs).collect()} == set(range(200))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in language.keep_known_language(unlabelled).collect()} == set(range(200))


def test_reordered_benchmark_items_are_found(spark, odd, empty):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "Seven, eight, nine; ten eleven twelve - one two three four five six."
    docs = spark.createDataFrame([(1, "x " + item.upper()), (2, moved), (3, "one two three four five and no more"), (4, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = by_id(decontaminate.benchmark_matches(docs, benchmark))
    assert {k: (r["item_id"], r["coverage"], r["tiles"]) for k, r in found.items()} == {1: (7, 1.0, 1), 2: (7, 1.0, 2)}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {3, 4}
    assert decontaminate.drop_contaminated(odd, benchmark).count() == odd.count()
    assert decontaminate.benchmark_matches(empty, benchmark).count() == 0
    assert decontaminate.benchmark_matches(odd, benchmark.limit(0)).count() == 0


def test_tiles_never_overlap():
    item = np.array([1, 2, 3, 4, 5, 6, 7, 8], dtype=np.uint64)
    text = np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 9, 6, 7, 8], dtype=np.uint64)
    assert sorted(decontaminate.tile(item, text, np.arange(14), 3)) == [(3, 5, 11), (5, 0, 0)]


def test_secrets_match_plain_regular_expressions(spark, odd, empty):
    parts = ["password: 'hunter2x'", "TOKEN=abc", "api_key=token: abcdefgh", "AKIA" + "Q" * 16, "AKIAQQ", "0123456789abcdef" * 2,
             "word", "é", "日本", "secret = \"s3cr3t/+=\"", "=", "deadbeef"]
    texts = [" ".join(random.choice(parts) for _ in range(random.randint(0, 12))) for _ in range(150)] + ODD_TEXTS
    found = by_id(secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    plain = [("assign", r"(?ia:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(plain)
                       for m in re.finditer(p, text or "") if len(m[group]) >= least)
        written = ",".join(f"{plain[k][0]}:{a}:{b}" for a, k, b in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest(), text
    assert secrets.secret_report(odd).count() == odd.count()
    assert secrets.secret_report(empty).count() == 0


def test_weak_parts_count_only_together(spark):
    value = "Zq8" * 8
    texts = [f"user=alice then {value}", f"only {value} here", "user=alice alone", f"user=alice {'far ' * 100}{value}",
             f"https://db.example.org user=alice {value}", f"{value * 10} user=alice"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = by_id(secrets.secret_report(docs))
    kinds = [[s.split(":")[0] for s in found[i]["spans"].split(",") if s] for i in range(len(texts))]
    assert kinds == [["identifier", "random"], [], [], [], ["endpoint", "identifier", "random"], ["random", "identifier"]]
    masked = by_id(secrets.mask_secrets(docs))
    assert masked[0]["text"] == "[SECRET] then [SECRET]" and masked[1]["text"] == texts[1] and masked[0]["spans"] == "k"
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["text"] for r in secrets.mask_secrets(nameless).collect()) == sorted(r["text"] for r in masked.values())


def test_mix_meets_its_targets(spark, odd, empty):
    rows = [(i, words(random.randint(0, 40)), "abcde"[min(4, i % 9)]) for i in range(400)] + [(999, "z " * 50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = [r.asDict() | {"source": rows[min(r["doc_id"], 400)][2]} for r in mixing.mix_plan_in_order(docs).collect()]
    assert len(plan) == len(rows)
    total = sum(len(t.split()) for _, t, _ in rows)
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    assert abs(sum({r["source"]: r["target"] for r in plan}.values()) - 1.5 * total) < 1e-3
    assert all(r["taken"] <= 2 * r["size"] for r in plan)
    places = [r["mix_position"] for r in mixing.training_order(docs).collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    assert mixing.mix_plan_in_order(odd).count() == odd.count()
    assert mixing.mix_plan_in_order(empty).count() == mixing.training_order(empty).count() == 0


@pytest.mark.parametrize("doc_id", [None, 5])
def test_mix_plans_rows_that_share_an_id_each_on_its_own(spark, doc_id):
    texts = ["x " * n for n in range(1, 41)] + ["x x"] * 3
    docs = spark.createDataFrame([(doc_id, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    plan = mixing.mix_plan_in_order(docs).collect()
    assert sorted(r["size"] for r in plan) == sorted(len(t.split()) for t in texts)
    served = mixing.training_order(docs).collect()
    assert sum(r["mix_words"] for r in served) == sum(r["taken"] for r in plan)
    assert sorted((len(r["text"].split()), r["mix_words"]) for r in served) == sorted(
        (r["size"], u["words"]) for r in plan for u in r["uses"])


def test_repeated_passages_match_brute_force(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 2_000)
    texts = [words(random.randint(0, 60), "ab") for _ in range(150)] + ODD_TEXTS + ["a " * 300]
    texts += [texts[i] + " - " + texts[i + 1] for i in range(30)]
    found = by_id(substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)))
    seen = set()
    for i, text in enumerate(texts):
        own, gone = (text or "").encode().split(), set()
        for start in range(len(own) - 19):
            window = tuple(own[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = b" ".join(w for j, w in enumerate(own) if j not in gone)
        assert tuple(found[i]) == (i, len(own), len(gone), hashlib.sha256(kept).hexdigest())
    assert substrings.remove_repeats(odd).count() == odd.count()
    assert substrings.remove_repeats(empty).count() == 0


def test_windows_are_told_apart_by_all_bits_of_their_hashes(monkeypatch):
    def alike(words, width):
        hashes = np.arange(max(0, len(words) - width + 1), dtype=np.uint64)
        return hashes << np.uint64(40) if width == substrings.WINDOW else hashes * np.uint64(0)

    monkeypatch.setattr(substrings, "window_hashes", alike)
    texts = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([words(60)])], names=["doc_id", "text"])
    sent = pa.Table.from_batches(substrings._post(1, np.zeros(0, np.uint64))(iter([texts])))
    assert len(substrings._factor_block(sent)) == 0


def test_neighbours_reach_the_recall_of_brute_force(spark):
    points = np.random.RandomState(1).normal(size=(600, 16))
    points[300:400] = points[300]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    bad = [(1000, None, 1), (1020, [0.0] * 16, 1), (1040, [float("nan")] * 16, 1), (1060, [None] * 16, 1), (1080, [1.0], 1), rows[20]]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, score int")
    found = neighbours.nearest(vectors).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = points @ points[q]
        true = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:20]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(true))
    assert len(found) == 600 and hits / 600 >= 0.9
    assert neighbours.nearest(vectors.limit(0)).count() == 0
    assert neighbours.nearest(vectors.filter("vec_id in (20, 21)")).count() == 1


@pytest.mark.parametrize("shared, spread", [(5.0, 0.0), (0.0, 0.7), (5.0, 0.3)])
def test_neighbours_are_found_among_vectors_that_point_one_way_or_differ_in_length(spark, shared, spread):
    draw = np.random.RandomState(2)
    points = draw.normal(size=(3000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[:, 0] += shared
    points *= draw.lognormal(0, spread, (3000, 1))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(vectors, query_step=100).collect()}
    scores = points[::100] @ points.T
    scores[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    true = {(100 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    assert len(found) == 600 and len(found & true) / 600 >= 0.95


def test_token_counts_equal_the_tokenizer(spark, odd, empty):
    import os

    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoder = tokens.Encoder(tokens.read_bytes(f"{folder}/byte_bpe_50k.tiktoken"), tokens.read_bytes(f"{folder}/byte_bpe_50k.json"))
    parts = ["a", "b ", "  ", "\n", "é", "word ", "<|endoftext|>", "'s", " x", "日本", "12 ", ".,"]
    for _ in range(300):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 300)))
        expected = len(whole.encode(text, add_special_tokens=False).ids)
        assert tokens.count_tokens(text, encoder, chunk=random.choice([40, 100]), overlap=random.choice([3, 20])) == expected
    for text in (" " * 1_200_000 + "a", "b" * 300_000, "日本。語 " * 60_000, "ab<|endoftext|>" * 20_000):
        assert tokens.count_tokens(text, encoder) == len(whole.encode(text, add_special_tokens=False).ids)
    found = by_id(tokens.token_counts(odd, folder))
    assert all(found[i]["n_tokens"] == len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS))
    assert tokens.token_counts(empty, folder).count() == 0


def test_url_cascade_is_exact(spark):
    hosts = ["net", "a.net", "x.example.net", "example.com", "b.example.com", "org", "q.org", "NET", "notnet", ""]
    paths = ["", "/", "/en/1", "/de/x?y", "/fr/#z", "/en"]
    rows = [(i, f"http://{h}{p}", "r") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    pages = spark.createDataFrame(rows + [(900, None, "r"), (901, "net/", "r")], "page_id long, url string, rule string")
    for found in urls.judge_urls(pages, urls.RULES).collect():
        fitting = [(len(rule), rule, verdict) for verdict, rule in urls.RULES for name, path in [rule.split("/", 1)]
                   if ("." + found["host"]).endswith("." + name) and found["path"].startswith("/" + path)]
        expected = max(fitting)[1:] if fitting else (None, "allow")
        assert (found["rule"], found["verdict"]) == expected, found
    assert urls.judge_urls(pages.limit(0), urls.RULES).count() == 0
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.Cascade(keys.filter("id % 7 = 0"), keys)
    assert keys.filter(cascade.holds(F.col("key")) != (F.col("key").cast("long") % 7 == 0)).count() == 0


def test_toxicity_is_learned_from_weak_votes(spark, odd, empty):
    marks = ["blarghest", "zonkified", "gruntlings"]
    rows = [(i, words(25) + (f" {random.choice(marks)} {random.choice(marks)} " if i % 5 == 0 else " ") + words(5)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)] + [(900, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(docs, labels).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in found if r["doc_id"] < 900)
    assert all(0 <= r["score"] <= 1 for r in found) and any(r["held_out"] for r in found)
    assert toxicity.toxicity_scores(odd, labels).count() == odd.count()
    assert toxicity.toxicity_scores(docs, labels.limit(0)).filter("score != 0").count() == 0
    assert toxicity.toxicity_scores(empty, labels).count() == 0


def test_held_out_quality_on_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).filter("held_out").join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.95 * found.count()


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/sf0.001"
    docs = corpus_pipeline.run(spark, folder)
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert {"doc_id", "text", "mix_position"} <= set(docs.columns)
    assert 0.7 * total <= docs.select("doc_id").distinct().count() <= total


def test_a_task_sends_a_common_passage_once():
    passage = words(60)
    texts = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array([f"{i} {passage} {i}" + " x" * 20_000 for i in range(200)])],
                                       names=["doc_id", "text"])
    sent = pa.Table.from_batches(substrings._post(1, np.zeros(0, np.uint64))(iter([texts])))
    inner = substrings.window_hashes(substrings.word_hashes(*substrings.text_buffer(pa.array([passage])))[0], 20)
    hashes = np.frombuffer(b"".join(sent["hashes"].to_pylist()), dtype=np.uint64)
    assert len(sent) > 1 and np.isin(hashes, inner).sum() == len(inner)
