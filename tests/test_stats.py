"""Game statistics against reference SQL; estimates and the model against their
stated error bounds; Elo against a plain-Python replay."""

from __future__ import annotations

import math

import pytest

from replaykit.plans import stats

from .conftest import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    (stats.game_results, stats.GAME_RESULTS_SQL),
    (stats.player_game_stats, stats.PLAYER_GAME_STATS_SQL),
    (stats.opening_duels, stats.OPENING_DUELS_SQL),
    (stats.trade_kill_rates, stats.TRADE_KILL_RATES_SQL),
    (stats.buy_type_win_rates, stats.BUY_TYPE_WIN_RATES_SQL),
    (stats.bomb_site_outcomes, stats.BOMB_SITE_OUTCOMES_SQL),
    (stats.utility_usage, stats.UTILITY_USAGE_SQL),
    (stats.weapon_class_kills, stats.WEAPON_CLASS_KILLS_SQL),
    (stats.flash_effectiveness, stats.FLASH_EFFECTIVENESS_SQL),
    (stats.average_damage_per_round, stats.AVERAGE_DAMAGE_PER_ROUND_SQL),
    (stats.headshot_rate_by_weapon, stats.HEADSHOT_RATE_BY_WEAPON_SQL),
    (stats.position_heatmap, stats.POSITION_HEATMAP_SQL),
    (stats.multi_kill_rounds, stats.MULTI_KILL_ROUNDS_SQL),
    (stats.clutch_rounds, stats.CLUTCH_ROUNDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stat_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    cols, rows = duckdb_rows(d, sql)
    assert_same_rows(job(spark, d), cols, rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_distinct_players_within_five_percent(spark, folder):
    d = tables_dir(folder)
    _, exact = duckdb_rows(d, stats.EXACT_DISTINCT_PLAYERS_SQL)
    got = {r["ds"]: r["n_players"] for r in stats.approx_distinct_players(spark, d).collect()}
    assert set(got) == {ds for ds, _ in exact}
    for ds, n in exact:
        assert abs(got[ds] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_duration_quantiles_close_to_exact(spark, folder):
    d = tables_dir(folder)
    _, exact = duckdb_rows(d, stats.EXACT_ROUND_DURATION_QUANTILES_SQL)
    got = {r["mapName"]: r for r in stats.approx_round_duration_quantiles(spark, d).collect()}
    assert set(got) == {m for m, *_ in exact}
    for m, n, p50, p90 in exact:
        assert got[m]["n_rounds"] == n
        for want, have in ((p50, got[m]["p50_s"]), (p90, got[m]["p90_s"])):
            assert abs(have - want) <= 0.05 * abs(want) + 1e-9


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_round_win_model_accuracy(spark):
    d = tables_dir("sf0.1")
    _, rows = duckdb_rows(d, """
        SELECT DISTINCT archive, demo, pos, winningSide = 'CT' AS y FROM rounds
        WHERE winningSide IN ('CT', 'T') AND ctFreezeTimeEndEqVal IS NOT NULL AND tFreezeTimeEndEqVal IS NOT NULL""")
    labels = {(a, b, p): y for a, b, p, y in rows}
    got = {(r["archive"], r["demo"], r["pos"]): r["p_ct_win"] for r in stats.round_win_model(spark, d).collect()}
    assert set(got) == set(labels)
    keys = sorted(labels)
    scores = [got[k] for k in keys]
    ys = [labels[k] for k in keys]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert _auc(scores, ys) >= 0.60
    assert abs(sum(scores) / len(scores) - sum(ys) / len(ys)) <= 0.05


def _elo_by_hand(game_rows):
    ratings, played = {}, {}
    for _, _, _, a, b, winner in sorted(game_rows):
        ra, rb = ratings.get(a, 1000.0), ratings.get(b, 1000.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        sa = 0.5 if winner is None else (1.0 if winner == a else 0.0)
        ratings[a], ratings[b] = ra + 32 * (sa - ea), rb + 32 * ((1 - sa) - (1 - ea))
        played[a] = played.get(a, 0) + 1
        played[b] = played.get(b, 0) + 1
    return ratings, played


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_elo_matches_sequential_replay(spark, folder):
    d = tables_dir(folder)
    _, results = duckdb_rows(d, stats.GAME_RESULTS_SQL)
    _, days = duckdb_rows(d, "SELECT archive, demo, min(ds) FROM rounds GROUP BY ALL")
    first = {(a, b): ds for a, b, ds in days}
    _, teams = duckdb_rows(d, """
        SELECT archive, demo, list_sort(list(DISTINCT team)) FROM (
          SELECT archive, demo, tTeam AS team FROM (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY pos) rn FROM rounds WHERE roundNum IS NOT NULL) WHERE rn = 1
          UNION ALL SELECT archive, demo, ctTeam FROM (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY pos) rn FROM rounds WHERE roundNum IS NOT NULL) WHERE rn = 1)
        WHERE team IS NOT NULL GROUP BY ALL""")
    team_of = {(a, b): t for a, b, t in teams}
    seen = {}
    for (a, b), ds in sorted(first.items(), key=lambda kv: (kv[1], kv[0])):
        mid = a.replace(".rar", "").rsplit("/", 1)[-1]
        seen.setdefault((mid, b), (ds, a))
    keep = {(a, b) for (mid, b), (ds, a) in seen.items()}
    games = [(first[(a, b)], a, b, *team_of[(a, b)], w) for a, b, _, w, _, _ in results
             if (a, b) in keep and len(team_of.get((a, b), [])) == 2]
    want_r, want_n = _elo_by_hand(games)
    got = {r["team"]: r for r in stats.team_elo_ratings(spark, d).collect()}
    assert set(got) == set(want_r)
    for t in want_r:
        assert math.isclose(got[t]["rating"], want_r[t], abs_tol=1e-6)
        assert got[t]["n_games"] == want_n[t]
