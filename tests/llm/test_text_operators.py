"""The text operators against brute force, exact round trips and held-out accuracy. All texts,
vectors and labels are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from replaykit.llm import contextmix, fingerprints, mixing, quality, setjoin, sharding, templates, tokenizer, topk, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "a", "Été 日本 🙂​", "x" * 30_000, "a b " * 5_000, "12 3'll  \t end"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    made = random.Random(1)
    vocabulary = ["".join(made.choice("abcdeno") for _ in range(made.randint(1, 7))) for _ in range(300)]
    base = [" ".join(made.choices(vocabulary, k=made.randint(1, 120))) for _ in range(60)]
    near = [" ".join("new" if i == 5 else w for i, w in enumerate(t.split())) for t in base[:30]]
    return ODD + base + near + base[:20] + [base[0]] * 15


def test_tokens_equal_those_of_the_library(spark, texts):
    import tiktoken

    ranks = tokenizer.read_ranks(tokenizer.load_ranks())
    library = tiktoken.Encoding("own", pat_str=tokenizer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = tokenizer.decode_tokens(tokenizer.encode_texts(table(spark, texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_encoding_leaves_no_memory_with_the_workers(spark):
    # Made-up words, nearly all different, so that every task's caches fill up.
    made = random.Random(6)
    docs = table(spark, [" ".join("".join(made.choices("abcdenorst", k=9)) for _ in range(20_000)) for _ in range(8)]).repartition(8).cache()

    def megabytes(batches):
        import pandas as pd

        time.sleep(4)
        for _ in batches:
            with open("/proc/self/statm") as file:
                yield pd.DataFrame({"mb": [int(file.read().split()[1]) * 4096 / 1e6]})

    def largest():
        return max(r[0] for r in spark.range(0, 8, 1, 8).mapInPandas(megabytes, "mb double").collect())

    tokenizer.encode_texts(docs.limit(8).withColumn("text", docs["lang"])).collect()
    before = largest()
    tokenizer.encode_texts(docs).write.format("noop").mode("overwrite").save()
    assert largest() < before + 40


def test_top_k_equals_brute_force(spark):
    made = random.Random(2)
    vectors = {i: [made.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(4)] for i in range(60)}
    rows = [*vectors.items(), (60, None), (61, [1.0, None, 0.0, 0.0]), (62, [float("nan")] * 4), (63, [float("inf")] * 4)]
    given = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in topk.top_k(given.filter("id % 7 = 0"), given, 5).collect()}
    want = {}
    for q in range(0, 60, 7):
        scores = sorted((-sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(vectors[q], v, strict=True)), i)
                        for i, v in vectors.items() if i != q)
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert got == want


def test_top_k_in_many_blocks(spark, monkeypatch):
    """Repeated ids, ties across tasks and several blocks of queries, against a plain search."""
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 16)
    rng = random.Random(5)
    rows = [(i % 90, [0, 1, 2], [rng.randint(-2, 2) for _ in range(3)]) for i in range(100)] + [(200, None, None), (None, [0], [1])]
    given = spark.createDataFrame(rows, "id long, terms array<int>, weights array<long>").repartition(9)
    asked = spark.createDataFrame(rows[20:60], given.schema)
    got = sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in topk.top_k(asked, given, 4).collect())
    want = []
    for query, _, weights in rows[20:60]:
        scores = sorted((-sum(a * b for a, b in zip(weights, w, strict=True)), i) for i, _, w in rows[:100] if i != query)
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:4])]
    assert got == sorted(want)


def test_top_k_of_empty_tables(spark):
    given = spark.createDataFrame([(1, [0], [1])], "id long, terms array<int>, weights array<long>")
    for queries, candidates in ((given.limit(0), given), (given, given.limit(0)), (given, given)):
        assert topk.top_k(queries, candidates).collect() == []


@pytest.mark.parametrize("n", [0, 1, 7, 50])
def test_shards_are_even_gapless_and_invertible(spark, n):
    rows = sharding.shard_rows(spark.range(n).withColumnRenamed("id", "doc_id"), 3, ["doc_id"]).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert all(found == list(range(len(found))) for found in slots.values()) and len(rows) == n
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    if n:
        order = sharding.Permutation(spark, n)
        ids = spark.range(n)
        assert ids.filter(order.inverse(order.forward(ids["id"])) == ids["id"]).count() == n


def test_mix_meets_its_targets(spark):
    rows = spark.createDataFrame([(i, "a" if i % 5 else ("b" if i % 2 else None), i % 9) for i in range(200)],
                                 "doc_id long, source string, size long")
    mixed = mixing.mix_sources(rows, mixing.cycling_weights(rows)).collect()
    total = sum(r["size"] for r in mixed)
    target = {r["source"]: (r["target"], r["source_size"]) for r in mixed}
    assert sum(t for t, _ in target.values()) == pytest.approx(total)
    for source, (goal, size) in target.items():
        assert goal <= 3 * size + 1e-6
        assert sum(r["taken"] for r in mixed if r["source"] == source) == round(goal)
    assert all(r["taken"] <= 3 * r["size"] and all(0 <= p["position"] <= 1 for p in r["places"]) for r in mixed)


def test_sources_merge_into_one_run(spark):
    # Made-up sizes; the first source fades from four times the other's weight to as much.
    rows = spark.createDataFrame([(i // 2, "a" if i % 2 else None, i % 7) for i in range(2_000)] + [(1, "a", 3)] * 2, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 4.0, 1.0), (None, 1.0, 1.0)], "source string, start double, end double")
    mixed = mixing.mix_sources(rows, weights).collect()
    run = sorted((p["start"], p["position"], p["words"], r["source"]) for r in mixed for p in r["places"])
    ends = [0]
    for start, _, words, _ in run:
        assert start == ends[-1]
        ends.append(start + words)
    assert len(mixed) == 2_002 and ends[-1] == sum(r["taken"] for r in mixed)
    assert [p for _, p, _, _ in run] == sorted(p for _, p, _, _ in run)
    early, late = ([(w, s) for _, _, w, s in part] for part in (run[:len(run) // 5], run[-len(run) // 5:]))
    share = [sum(w for w, s in part if s) / sum(w for w, _ in part) for part in (early, late)]
    assert share[0] > 0.75 and share[1] < 0.65


@pytest.mark.parametrize("blank", ["b", "all"])
def test_sources_without_words_take_no_part(spark, blank):
    # Made-up texts; the columns that the mix works with are the documents' own as well.
    rows = [(i, None if blank == "all" or i % 2 else "some words here", "b" if i % 2 else "a", i, "x", "y") for i in range(20)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int, start string, end string")
    sizes = mixing.word_counts(docs).withColumn("weight", mixing.F.lit(7))
    placed = mixing.mix_sources(sizes, mixing.cycling_weights(sizes))
    found = placed.collect()
    assert len(found) == 23 and all(r["weight"] == 7 and (r["taken"] == 0) == (not r["size"]) for r in found)
    assert {r["source"]: r["target"] for r in found}["b"] == 0
    ordered = mixing.training_order(docs, placed)
    assert ordered.columns == docs.columns and ordered.filter("text is null").count() == 0
    assert {r["doc_id"] for r in ordered.collect()} == (set() if blank == "all" else set(range(0, 20, 2)))


@pytest.mark.parametrize("label", [0, 1])
def test_quality_labels_that_are_all_alike(spark, label):
    docs = table(spark, [f"made up text number {i}" for i in range(30)] + ODD)
    found = quality.score_quality(docs, spark.createDataFrame([(i, label) for i in range(30)], "doc_id long, quality int")).collect()
    assert len(found) == 30 + len(ODD) and all((r["score"] > 0.9) == bool(label) and (r["score"] < 0.1) == (not label) for r in found)


def test_fingerprints_tell_copies_from_others(spark, texts):
    marked = fingerprints.fingerprint(table(spark, texts))
    rows = {r["doc_id"]: r["fingerprint"] for r in marked.collect()}
    by_text = {}
    for i, text in enumerate(texts):
        assert by_text.setdefault(text or "", rows[i]) == rows[i]
    pair = spark.createDataFrame([(rows[9], rows[9]), (rows[9], rows[10]), ("", rows[9])], "a string, b string")
    same, other, empty = (r[0] for r in pair.select(fingerprints.likeness(pair["a"], pair["b"])).collect())
    assert same == 1.0 and other < 0.5 and empty == 0.0


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_linked_texts_equal_brute_force(spark, texts, width, percent):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in setjoin.near_duplicates(table(spark, texts), width, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_recurring_lines_go_from_later_documents(spark):
    notice = "page {} of this long notice stands in many documents here"
    made = ["own words of the first text\n" + notice.format(1), notice.format(22) + "\nshort line", "short line", None, "",
            "a line that only this one document has in it"]
    rows = {r["doc_id"]: r for r in templates.drop_recurring_lines(table(spark, made)).collect()}
    assert [rows[i]["text"] for i in range(6)] == [made[0], "short line", "short line", None, "", made[5]]
    assert [rows[i]["n_dropped"] for i in range(6)] == [0, 1, 0, 0, 0, 0]


def test_lines_of_unlike_rows_with_one_id(spark):
    # Made-up rows: the doc_id 1 stands for two texts and for a copy of one; only the shared line goes.
    shared = "this long notice stands in many of the documents here"
    rows = [(1, f"first own line\n{shared}"), (1, f"{shared}\nsecond own line\nthird own line\nfourth own line"),
            (1, f"first own line\n{shared}"), (2, f"fifth own line\n{shared}"), (None, shared), (None, None)]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], "doc_id long, text string, lines string, code int")
    found = templates.drop_recurring_lines(docs).collect()
    assert all((r["lines"], r["code"]) == ("kept", 5) for r in found)
    told = sorted((r["doc_id"] or 0, r["text"] or "", r["n_dropped"]) for r in found)
    lines = [line for _, text, _ in told for line in text.split("\n")]
    assert len(told) == 6 and told[1] == (0, shared, 0) and (2, "fifth own line", 1) in told
    # The two copies are one document: either both keep the line or both lose it.
    assert lines.count(shared) in (2, 3) and lines.count("first own line") == 2
    assert all(lines.count(f"{n} own line") == 1 for n in ("second", "third", "fourth", "fifth"))


def test_short_lines_recur_if_many_documents_hold_them(spark):
    # Made-up lines: each is held by as many documents as its number of words asks for, or by one fewer.
    held = {"menu": 64, "log in": 32, "all rights reserved": 16, "page 1 of 9": 8, "released under the mit license": 4,
            "sign up for our free letter": 2, "home": 63, "log out": 31, "no rights reserved": 15, "see 1 or 9": 7, "not under the mit license": 3}
    made = ["\n".join([f"{i}", *[line.replace("1", str(i)) for line, n in held.items() if i < n]]) for i in range(70)]
    rows = {r["doc_id"]: r["text"] for r in templates.drop_recurring_lines(table(spark, made)).collect()}
    gone = list(held)[:6]
    assert rows[0] == made[0]
    for i in range(1, 70):
        kept = [line.replace("1", str(i)) for line, n in held.items() if i < n and line not in gone]
        assert rows[i] == "\n".join([f"{i}", *kept])


def test_word_scores_equal_direct_counts(spark, texts):
    df = table(spark, texts)
    rows = {r["doc_id"]: r for r in contextmix.score_texts(df, df["doc_id"] % 3 != 0).collect()}
    held = [words(t) + ["<end>"] for t in texts]
    counts = Counter(w for i, t in enumerate(held) if i % 3 for w in t)
    total = sum(counts.values())
    for i, tokens in enumerate(held):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert rows[i]["base_score"] == pytest.approx(base) and -1e9 < rows[i]["score"] < 0


def test_longer_unknown_words_are_less_likely(spark, texts):
    # Made-up words of random letters, far less likely than the smallest float; one of them is learned from once.
    made = random.Random(7)
    long = ["".join(made.choices("abcdeno", k=n)) for n in (2_000, 6_000, 3_000)]
    df = table(spark, texts + long)
    found = {r["doc_id"]: r["score"] for r in contextmix.score_texts(df, ~df["doc_id"].isin(len(texts), len(texts) + 1)).collect()}
    short, longer = found[len(texts)], found[len(texts) + 1]
    assert short < -1_000 and 2.7 < longer / short < 3.3
    assert all(math.isfinite(s) for s in found.values()) and found[len(texts) + 2] > -20


def test_language_model_learns_from_every_word(spark):
    # Made-up words, most of them met once; small blocks, so that beginnings go on in others.
    made = random.Random(8)
    told = sorted({"".join(made.choices("abcde", k=made.randrange(1, 9))).encode() for _ in range(3_000)})
    counts = [made.choice([0, 1, 1, 1, 2, 50]) for _ in told]

    def fitted(size):
        rows = [(told[i:i + size], counts[i:i + size]) for i in range(0, len(told), size)]
        blocks = spark.createDataFrame(rows, "word array<binary>, n array<long>").repartition(3)
        return contextmix.fit(blocks)(), [contextmix.Block(w, np.array(n, float)) for w, n in rows]

    (whole, (block,)), (split, parts) = fitted(len(told)), fitted(170)
    assert whole.table[:256].sum() == 8 * sum(n * (len(w) + 1) for w, n in zip(told, counts, strict=True))
    for name in ("weights", "refined"):
        assert np.allclose(getattr(whole, name), getattr(split, name), atol=1e-4)
    scores = [split.spell(b) for b in parts]
    assert np.allclose(np.concatenate(scores), whole.spell(block), atol=1e-3)
    # After a whole beginning, the counts are those of all learned words that begin so.
    begun = Counter()
    for word, n in zip(told, counts, strict=True):
        for i in range(len(word) + 1):
            begun[word[:i]] += n
    first = next(block.whole_counts(whole.shared, whole.totals))[block.pairs]
    assert first.tolist() == [begun[w[:i]] for w in told for i in range(len(w) + 1)]


@pytest.mark.parametrize(("label", "score"), [("quality", quality.score_quality), ("toxic", toxicity.score_toxicity)])
def test_classifiers_on_texts_not_learned_from(spark, label, score):
    made = random.Random(3)
    plain = ["river", "stone", "walks", "under", "green", "house", "seven", "birds"]
    rows, labels = [], []
    for i in range(400):
        side, told = i % 2, made.choices(plain, k=30)
        if label == "quality" and not side:
            told = [w.upper() + "!!" for w in told]
        if label == "toxic" and side:
            told[made.randrange(30)] = made.choice(["awfulword", "nastyword"])
        rows.append(" ".join(told))
        labels.append((i, side))
    docs = table(spark, rows + ODD)
    found = {r["doc_id"]: r["score"] for r in score(docs, spark.createDataFrame(labels, f"doc_id long, {label} int")).collect()}
    assert len(found) == 400 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.5) == side for i, side in labels) > 380


@pytest.mark.parametrize(("n", "toxic"), [(0, 0), (60, 0), (60, 1), (60, 10)])
def test_few_toxic_labels_call_no_clean_text_toxic(spark, n, toxic):
    # Made-up texts; every sixth holds the telling word, and the first few of those are labelled.
    made = random.Random(4)
    told = [made.choices(["river", "stone", "walks", "under", "green", "house", "seven", "birds"], k=20) for _ in range(120)]
    docs = table(spark, [" ".join(["awfulword", *t] if i % 6 == 0 else t) for i, t in enumerate(told)])
    labels = [(i, int(i % 6 == 0)) for i in range(120) if i % 6 or i < 6 * toxic][:n]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert len(found) == 120 and all(s < 0.5 for i, s in found.items() if i % 6)
    if toxic == 10:
        assert all(s >= 0.5 for i, s in found.items() if i % 6 == 0)


def test_documents_without_id_reach_the_corpus(spark, tmp_path):
    # Made-up texts: two without a doc_id are new, one is a copy of a document that has one.
    made = random.Random(5)
    told = [" ".join(str(made.random()).replace("0.", "w") for _ in range(30)) for _ in range(4)]
    rows = [(7, told[0]), (None, told[1]), (None, told[2]), (None, told[0]), (3, told[3])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "corpus")
    found = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(found.values()) == sorted(told) and {3, 7} < set(found) <= {3, 7, 8, 9, 10}


@pytest.mark.parametrize("run", [
    tokenizer.encode_texts, fingerprints.fingerprint, setjoin.near_duplicates, templates.drop_recurring_lines,
    lambda df: contextmix.score_texts(df, df["doc_id"] > 0),
    lambda df: mixing.mix_sources(mixing.word_counts(df), mixing.cycling_weights(df))])
def test_empty_tables_give_no_rows(spark, run):
    assert run(table(spark, [])).count() == 0
