"""Data-quality reports against reference SQL; name variants against plain Python."""

from __future__ import annotations

import pytest

from replaykit.plans import quality

from .conftest import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    (quality.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (quality.null_key_rows, quality.NULL_KEY_ROWS_SQL),
    (quality.relisted_replays, quality.RELISTED_REPLAYS_SQL),
    (quality.replay_manifest, quality.REPLAY_MANIFEST_SQL),
    (quality.archive_match_ids, quality.ARCHIVE_MATCH_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    cols, rows = duckdb_rows(d, sql)
    assert_same_rows(job(spark, d), cols, rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_name_variants_by_hand(spark, folder):
    d = tables_dir(folder)
    _, rows = duckdb_rows(d, "SELECT DISTINCT steamID, name FROM player_frames "
                             "WHERE steamID IS NOT NULL AND name IS NOT NULL")
    by_id = {}
    for sid, name in rows:
        by_id.setdefault(sid, set()).add(name)
    want = {sid: (len(ns), sorted(ns), len({n.strip().lower() for n in ns}) == 1)
            for sid, ns in by_id.items() if len(ns) > 1}
    got = {r["steamID"]: (r["n_names"], list(r["names"]), r["trivial"])
           for r in quality.player_name_variants(spark, d).collect()}
    assert got == want
