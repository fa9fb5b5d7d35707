"""Periodic runs against a comparison of all lags. All texts are made up for the tests."""

from __future__ import annotations

import random

from replaykit.llm.runs import fold_runs

SCHEMA = "doc_id long, text string, runs string"


def all_runs(words: list[str]) -> tuple[list[tuple], str]:
    """Runs by definition, and the words left beyond the first periods."""
    found = {}
    for lag in range(1, len(words)):
        i = lag
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            if i > start and i - start + lag >= max(6, 4 * lag):
                found.setdefault((start - lag, i - start + lag), lag)
            i += i == start
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_those_of_all_lags(spark):
    made = random.Random(1)
    texts = [None, "", " \t\n", "a", "a a a a a", "A a A a A a A a", "  " * 7]
    for _ in range(400):
        parts = []
        for _ in range(made.randint(1, 4)):
            turn = made.choices("abc", k=made.randint(1, 9))
            parts += (turn * made.randint(1, 9))[:made.randint(1, 70)]
        texts.append("\t".join(parts))
    rows = fold_runs(spark.createDataFrame([(i, t, "replaced") for i, t in enumerate(texts)] * 2, SCHEMA)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        assert ([tuple(r) for r in row["runs"]], row["folded"]) == all_runs([w.decode() for w in words])


def test_very_long_runs(spark):
    texts = ["a " * 400_000, "".join(f"{i % 50_000} " for i in range(400_000)), "x b c " * 100_000 + "end"]
    rows = {r["doc_id"]: r for r in fold_runs(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [[tuple(r) for r in rows[i]["runs"]] for i in range(3)] == [[(0, 400_000, 1)], [(0, 400_000, 50_000)], [(0, 300_000, 3)]]
    assert rows[2]["folded"] == "x b c end"


def test_no_texts(spark):
    assert fold_runs(spark.createDataFrame([], SCHEMA)).count() == 0
