"""The streamed filter audit against applying every order to all documents. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from replaykit.llm.audit import audit_orders, count_failures
from replaykit.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, part string"


def applied(docs: list[tuple], labels: dict) -> dict:
    """Counts by part, order and step, from sending every document through every order."""
    first: dict = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    counts: dict = {}
    fallen: Counter = Counter()
    for order in permutations("ABCDE"):
        for doc_id, text, lang, _ in docs:
            text, good, toxic = text or "", *labels.get(doc_id, (0, 0))
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                     "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
            gone = False
            for i, name in enumerate(order):
                row = counts.setdefault((lang or "", "".join(order), i + 1), Counter())
                falls = fails[name] and not gone
                row.update(kept=not fails[name] and not gone, removed=falls, redundant=fails[name] and gone, good_lost=falls and good,
                           toxic_lost=falls and toxic, unique_fails=fails[name] and sum(fails.values()) == 1)
                fallen[lang or "", name] += falls
                gone |= falls
    return {k: (*(row[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), fallen[k[0], k[1][k[2] - 1]])
            for k, row in counts.items()}


def audited(spark, files: list[list[tuple]], labels: list[tuple], files_per_batch: int = 1) -> dict:
    location = new_run_folder(spark, "audit-test")
    given = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counts = None
    for rows in files:
        # The stream is stopped after every file and started again.
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}/documents")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{location}/documents")
        counts = count_failures(stream, given, f"{location}/state")
    return {tuple(r)[:3]: tuple(r)[3:] for r in audit_orders(counts).collect()}


def test_earlier_ids_that_arrive_later_are_first(spark):
    plain = " ".join(f"word{i}" for i in range(250))
    files = [[(9, plain, "en", "x"), (12, plain, None, "x"), (8, "same same", "en", "x"), (None, plain, "en", "x"), (None, plain, "en", "x")],
             [(5, plain, "fr", "x"), (5, plain, "fr", "x"), (5, plain, "en", "x"), (7, None, "en", "x"), (20, "same same", "fr", "x")],
             [(2, plain, None, "x"), (3, "", "fr", "x"), (30, "LOUD # " * 300, "fr", "x"), (9, plain, "en", "x"), (31, plain + " $", "en", "x")]]
    labels = [(9, 1, 0), (9, 1, 0), (5, 0, 1), (2, 1, None), (30, None, 1), (None, 1, 1), (99, 1, 1)]
    want = applied([r for rows in files for r in rows], {9: (1, 0), 5: (0, 1), 2: (1, 0), 30: (0, 1)})
    assert audited(spark, files, labels) == want


def test_no_documents(spark):
    assert audited(spark, [[]], []) == {}
