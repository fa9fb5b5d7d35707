"""Archive landing, unpacking, member selection and replay decoding against
plain-Python versions (zipfile, dicts) and an exact round trip."""

from __future__ import annotations

import io
import json
import math
import zipfile
from datetime import date, timedelta

import pytest

from replaykit.plans import crawl
from replaykit.schemas import TABLES
from replaykit.sources.replays import read_replays, split_tables
from replaykit.sources.tables import read_table

from .conftest import duckdb_rows, tables_dir


def _expected_landed(spark, d):
    links = [(r["ds"], r["pos"], r["demo_url"]) for r in crawl.resolve_demo_links(spark, d).collect()]
    _, responses = duckdb_rows(d, "SELECT url, status, content, fetched_at FROM download_responses")
    by_path = {}
    for ds, pos, url in links:
        day_after = date.fromisoformat(ds) + timedelta(days=1)
        tries = [r for r in responses if r[0] == url and r[3].date() == day_after]
        ok = [r for r in tries if r[1] == 200]
        if not ok:
            continue
        best = max(ok, key=lambda r: r[3])
        path = f"/tmp/{ds}/{url.rsplit('/', 1)[-1]}.rar"
        if path not in by_path or by_path[path][0] < pos:
            by_path[path] = (pos, ds, bytes(best[2]))
    return {p: (ds, content) for p, (_, ds, content) in by_path.items()}


def zipped(members: dict) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members.items():
            z.writestr(name, content)
    return packed.getvalue()


def test_match_id_removes_every_rar(spark):
    from replaykit.functions.columns import match_id_from_path

    # Archive paths made up for the test.
    df = spark.createDataFrame([("/tmp/d/a.rar.b.rar",), ("/tmp/d/70.rar",)], "p STRING")
    assert [r[0] for r in df.select(match_id_from_path("p")).collect()] == ["a.b", "70"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b)
    return a == b


def test_replay_documents_round_trip(spark):
    # Replay documents are built by the test from the odd tables' rows (parsed
    # replays as the parser would emit them), zipped, decoded and split again.
    d = tables_dir("odd")
    tables = {t: read_table(spark, d, t) for t in TABLES}
    games = [tuple(r) for r in tables["kills"].select("archive", "demo").distinct().limit(3).collect()]
    docs = {}
    for t, spec in TABLES.items():
        cols = [c for c in tables[t].columns if c not in ("ds", "archive", "demo", "pos")]
        for r in tables[t].dropDuplicates(["archive", "demo", "pos"]).collect():
            if (r["archive"], r["demo"]) not in games:
                continue
            doc = docs.setdefault((r["archive"], r["demo"]), {"ds": r["ds"], "arrays": {}})
            doc["arrays"].setdefault(spec.document_key, []).append((r["pos"], {c: r[c] for c in cols}))
    members = []
    for (archive, demo), doc in docs.items():
        body = {}
        for key, items in doc["arrays"].items():
            top = max(p for p, _ in items)
            arr = [None] * (top + 1)
            for p, row in items:
                arr[p] = {k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in row.items()}
            body[key] = [x if x is not None else {} for x in arr]
        members.append((doc["ds"], archive, demo, json.dumps(body).encode()))
    members.append(("2024-01-01", "/tmp/2024-01-01/1.rar", "broken.dem", b"{not json"))
    members.append(("2024-01-01", "/tmp/2024-01-01/1.rar", "binary.dem", b"HL2DEMO\x00\x01"))
    mdf = spark.createDataFrame(members, "ds STRING, path STRING, member STRING, content BINARY")
    replays = read_replays(mdf)
    errors = {r["member"]: r["error"] for r in replays.collect()}
    assert errors["broken.dem"] and errors["binary.dem"]
    assert sum(e is None for e in errors.values()) == len(docs)
    split = split_tables(replays)
    for t in TABLES:
        cols = [c for c in tables[t].columns if c not in ("ds",)]
        want = {}
        for r in tables[t].dropDuplicates(["archive", "demo", "pos"]).collect():
            if (r["archive"], r["demo"]) in games:
                want[(r["archive"], r["demo"], r["pos"])] = r
        got = {(r["archive"], r["demo"], r["pos"]): r for r in split[t].collect()
               if (r["archive"], r["demo"], r["pos"]) in want}
        assert set(got) == set(want)
        for k, w in want.items():
            for c in cols:
                gv, wv = got[k][c], w[c]
                if isinstance(wv, float) and math.isnan(wv):
                    assert gv is None or math.isnan(gv)
                else:
                    assert _same(gv, wv), (t, k, c, gv, wv)


def test_ingest_replays_equals_table_load(spark):
    # Replay documents built by the test from every odd-table row of three games;
    # loading them must store what loading those rows directly stores.
    from replaykit.operators.load import plan_load
    from replaykit.plans.loads import ingest_replays
    from replaykit.session import new_run_folder

    d = tables_dir("odd")
    tables = {t: read_table(spark, d, t) for t in TABLES}
    games = [tuple(r) for r in tables["player_frames"].select("archive", "demo").distinct()
             .orderBy("archive", "demo").limit(3).collect()]
    docs = {}
    for t, spec in TABLES.items():
        cols = [c for c in tables[t].columns if c not in ("ds", "archive", "demo", "pos")]
        for r in tables[t].dropDuplicates(["archive", "demo", "pos"]).collect():
            if (r["archive"], r["demo"]) in games:
                doc = docs.setdefault((r["archive"], r["demo"]), {"ds": r["ds"], "arrays": {}})
                doc["arrays"].setdefault(spec.document_key, {})[r["pos"]] = {
                    c: (None if isinstance(r[c], float) and math.isnan(r[c]) else r[c]) for c in cols}
    members = []
    for (archive, demo), doc in docs.items():
        body = {k: [v[i] for i in sorted(v)] for k, v in doc["arrays"].items()}
        members.append((doc["ds"], archive, demo, json.dumps(body).encode()))
    replays = read_replays(spark.createDataFrame(members, "ds STRING, path STRING, member STRING, content BINARY"))
    got = dict.fromkeys(TABLES, 0)
    for r in ingest_replays(spark, replays, new_run_folder(spark, "replays-test")).collect():
        got[r["table_name"]] += r["n_inserted"]
    for t in TABLES:
        subset = tables[t].join(spark.createDataFrame(games, "archive STRING, demo STRING"), ["archive", "demo"])
        dense = subset.dropDuplicates(["archive", "demo", "pos"])
        assert got[t] == plan_load(dense, t).kept.count(), t


def test_staging_tree_lists_archives_of_all_days(spark):
    from replaykit.session import new_run_folder
    from replaykit.sources.staging import list_archives, write_files

    # Made-up files: only those directly in a day's folder with the right suffix are archives.
    names = {"/tmp/2024-01-01/70.rar": b"PK", "/tmp/2024-01-01/_71.rar": b"", "/tmp/2024-01-02/.72.rar": b"abc", "/tmp/2024-01-02/70.rar": None,
             "/tmp/2024-01-02/73.RAR": b"x", "/tmp/2024-01-02/70/inner.rar": b"y", "/tmp/notes/74.rar": b"z", "/tmp/75.rar": b"z"}
    root = new_run_folder(spark, "staging-test")
    assert list_archives(spark, root).count() == 0
    files = spark.createDataFrame(list(names.items()), "path string, content binary")
    for _ in range(2):
        write_files(files, root)
    assert {tuple(r) for r in list_archives(spark, root).collect()} == {
        (p[5:15], p, len(names[p] or b"")) for p in list(names)[:4]}
    with pytest.raises(Exception, match="outside of the staging tree"):
        write_files(files.selectExpr("'/../../x.rar' AS path", "content"), root)


def test_constraint_failure_mode(spark):
    from replaykit.operators.load import plan_load

    d = tables_dir("odd")
    kills = read_table(spark, d, "kills")
    rejected = plan_load(kills, "kills").rejects.count()
    assert rejected > 0
    with pytest.raises(Exception, match="refuses a row"):
        plan_load(kills, "kills", on_error="fail").kept.count()
