"""Small cases worked out by hand. Rows are changed copies of real ones, so all columns exist."""

from __future__ import annotations

from pyspark.sql import functions as F

from replaykit.operators.games import pair_grenades
from replaykit.operators.stats import player_game_stats
from replaykit.plans import crawl
from replaykit.sources.tables import read_table
from tests.conftest import tables_dir


def test_unknown_headshot_counts_as_none(spark):
    kill = read_table(spark, tables_dir("sf0.001"), "kills").limit(1).withColumns({
        "attackerSteamID": F.lit("1"), "victimSteamID": F.lit("2"), "assisterSteamID": F.lit(None).cast("string"),
        "attackerSide": F.lit("CT"), "victimSide": F.lit("T"), "isHeadshot": F.lit(None).cast("boolean")})
    damages = read_table(spark, tables_dir("sf0.001"), "damages").limit(0)
    row = next(r for r in player_game_stats(kill, damages).collect() if r["steamID"] == "1")
    assert (row["kills"], row["headshots"]) == (1, 0)


def test_entity_thrown_again_on_the_tick_of_its_destruction(spark):
    one = read_table(spark, tables_dir("sf0.001"), "grenades").limit(1).withColumns({"roundNum": F.lit(1), "entityId": F.lit("7")})
    ticks = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(a).alias("a"), F.lit(b).alias("b")) for p, a, b in ((0, 10, 20), (1, 20, 30), (2, 40, 40))])
    rows = one.withColumn("at", F.explode(ticks)).withColumns({"pos": F.col("at.p"), "throwTick": F.col("at.a"), "destroyTick": F.col("at.b")}).drop("at")
    assert sorted((r["throwTick"], r["destroyTick"]) for r in pair_grenades(rows).collect()) == [(10, 20), (20, 30), (40, 40)]


def test_link_jobs_store_why_pages_failed(spark, tmp_path):
    pages = read_table(spark, tables_dir("sf0.001"), "crawl_pages")
    listing = F.col("url").contains("startDate=")
    pages.withColumn("status", F.when(listing, F.col("status")).otherwise(503)).write.parquet(str(tmp_path / "crawl_pages.parquet"))
    for job in (crawl.extract_listing_links, crawl.extract_match_page_link, crawl.extract_demo_link, crawl.resolve_demo_links):
        job(spark, str(tmp_path), str(tmp_path / job.__name__))
        assert "reason" in spark.read.parquet(str(tmp_path / job.__name__ / "_rejects")).columns
    days = spark.read.parquet(str(tmp_path / "resolve_demo_links" / "_rejects"))
    assert days.columns == ["ds", "stage", "item", "reason"]
    assert days.filter("reason like 'Error 503 for %'").count() > 0
    assert crawl.resolve_demo_links(spark, str(tmp_path)).count() == 0
