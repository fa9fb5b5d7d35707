"""Streams against the batch jobs: the same targets, counts and report, and a
restart that loads nothing twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replaykit.operators.load import plan_load
from replaykit.plans import crawl, loads, streams
from replaykit.schemas import TABLES
from replaykit.sources.tables import read_events

from .conftest import _norm, tables_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_stream_equals_batch(spark, folder):
    d = tables_dir(folder)
    got = {r["table_name"]: r["n_rows"] for r in streams.ingest_stream(spark, d).collect()}
    want = {t: plan_load(read_events(spark, d, t), t).kept.count() for t in TABLES}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stream_kill_counts_equal_batch(spark, folder):
    d = tables_dir(folder)
    got = {(r["ds"], r["matchID"]): r["n_kills"] for r in streams.stream_kill_counts(spark, d).collect()}
    batch = loads.load_kills(spark, d).groupBy("ds", "matchID").agg(F.count(F.lit(1)).alias("n"))
    want = {(r["ds"], r["matchID"]): r["n"] for r in batch.collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_stream_download_report_equals_batch(spark, folder):
    d = tables_dir(folder)
    got = {r["ds"]: (r["n_demos"], list(r["demo_urls"])) for r in streams.stream_download_report(spark, d).collect()}
    want = {r["ds"]: (r["n_demos"], list(r["demo_urls"])) for r in crawl.download_report(spark, d).collect()}
    assert got == want


def test_day_by_day_loads_equal_one_load(spark):
    from replaykit.operators.load import load_table, read_target
    from replaykit.session import new_run_folder

    d = tables_dir("sf0.01")
    rows = read_events(spark, d, "kills")
    days = sorted(r["ds"] for r in rows.select("ds").distinct().collect())
    step = new_run_folder(spark, "day-by-day")
    for ds in days:
        load_table(spark, rows.filter(F.col("ds") == ds), step, "kills")
    once = new_run_folder(spark, "all-at-once")
    load_table(spark, rows, once, "kills")
    a = sorted((tuple(_norm(v) for v in r) for r in read_target(spark, step, "kills").collect()), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in read_target(spark, once, "kills").collect()), key=repr)
    assert a == b


def test_many_micro_batches_equal_batch(spark):
    # The kills table is split by day into separate files in a scratch folder so
    # the stream sees one micro-batch per day, in day order.
    import time

    from replaykit.operators.load import read_target
    from replaykit.session import new_run_folder
    from replaykit.streaming.loads import run_load_stream

    d = tables_dir("sf0.01")
    rows = read_events(spark, d, "kills")
    landing = new_run_folder(spark, "landing") + "/kills.parquet"
    for ds in sorted(r["ds"] for r in rows.select("ds").distinct().collect()):
        rows.filter(F.col("ds") == ds).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    source = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    location = new_run_folder(spark, "multi-batch")
    run_load_stream(spark, source, "kills", location, f"{location}/_checkpoints/kills")
    got = sorted((tuple(_norm(v) for v in r) for r in read_target(spark, location, "kills").collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in loads.load_kills(spark, d).collect()), key=repr)
    assert got == want
    batches = spark.read.parquet(f"{location}/_parsed/kills").select("batch").distinct().count()
    assert batches > 1


def stored_rows(spark, location):
    from replaykit.operators.load import read_target

    return sorted((tuple(_norm(v) for v in r) for r in read_target(spark, location, "kills").collect()), key=repr)


def stream_files(spark, files, location, restart=False):
    """Stream tables of kills as files in the given order, a micro-batch each; returns the running counts."""
    from replaykit.streaming import loads as stream

    landing, counts = f"{location}/landing", f"{location}/_kill_counts"
    for i, rows in enumerate(files):
        rows.coalesce(1).write.mode("append").parquet(landing)
        if restart or i == len(files) - 1:
            source = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(landing)
            stream.run_load_stream(spark, source, "kills", location, f"{location}/_checkpoints/kills", counts_path=counts)
    return {(r["ds"], r["matchID"]): r["n_kills"] for r in stream.kill_counts(spark, counts).collect()}


def check_against_batch(spark, files, location, restart=False):
    from functools import reduce

    from replaykit.operators.load import load_table
    from replaykit.session import new_run_folder

    counts = stream_files(spark, files, location, restart)
    once = new_run_folder(spark, "once")
    load_table(spark, reduce(lambda a, b: a.unionAll(b), files), once, "kills")
    want = stored_rows(spark, once)
    assert stored_rows(spark, location) == want
    found = {}
    for row in want:
        found[row[0], row[1]] = found.get((row[0], row[1]), 0) + 1
    assert counts == found


def test_earlier_rows_that_arrive_late_take_their_keys_back(spark):
    # One replay listed on two days: the later day's rows land first.
    from replaykit.session import new_run_folder

    kills = read_events(spark, tables_dir("sf0.01"), "kills")
    one = kills.limit(1).select("archive", "demo")
    replay = kills.join(one, ["archive", "demo"]).select(*kills.columns)
    relisted = replay.withColumn("ds", F.lit("2031-01-02")).withColumn("archive", F.regexp_replace("archive", "^/tmp/[^/]*", "/tmp/2031-01-02"))
    check_against_batch(spark, [relisted, replay], new_run_folder(spark, "late-day"), restart=True)


def test_a_replay_refused_late_loses_its_rows(spark):
    # Made-up order: a replay's good rows land first, the row that breaks a rule lands last.
    from replaykit.session import new_run_folder

    kills = read_events(spark, tables_dir("sf0.01"), "kills")
    one = kills.filter("isTrade is not null").limit(1).select("archive", "demo")
    replay = kills.join(one, ["archive", "demo"]).select(*kills.columns)
    broken = replay.limit(1).withColumns({"isTrade": F.lit(None).cast("boolean"), "pos": F.lit(9999)})
    others = kills.join(one, ["archive", "demo"], "left_anti").select(*kills.columns)
    check_against_batch(spark, [replay, others, broken], new_run_folder(spark, "late-refusal"), restart=True)


def test_rows_in_any_order_and_split_equal_batch(spark):
    from replaykit.session import new_run_folder

    kills = read_events(spark, tables_dir("odd"), "kills")
    part = F.pmod(F.xxhash64("archive", "demo", "pos", F.lit(3)), F.lit(4))
    files = [kills.filter(part == i) for i in (2, 0, 3, 1)]
    check_against_batch(spark, files, new_run_folder(spark, "any-order"))


def test_a_micro_batch_that_runs_again_changes_nothing(spark):
    from replaykit.operators.load import create_tables, write_target
    from replaykit.schemas import TABLES as specs
    from replaykit.session import new_run_folder
    from replaykit.streaming.loads import load_batch_fn

    kills = read_events(spark, tables_dir("odd"), "kills")
    location = new_run_folder(spark, "run-again")
    create_tables(spark, location, ["kills"])
    # What a run leaves that stopped half way: some of the planned rows.
    write_target(plan_load(kills, "kills").kept.select(*specs["kills"].columns).limit(40), location, "kills")
    run = load_batch_fn(spark, "kills", location)
    want = sorted((tuple(_norm(v) for v in r) for r in plan_load(kills, "kills").kept.select(*specs["kills"].columns).collect()), key=repr)
    for _ in range(2):
        run(kills, 0)
        assert stored_rows(spark, location) == want
