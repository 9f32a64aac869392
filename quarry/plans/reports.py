"""End-to-end report jobs: read inputs, compute, and write result tables.

Each job takes ``out_dir``; without it, the tables go to a fresh folder under
the session's checkpoint location. Writes use ``overwrite`` so a rerun
replaces earlier output instead of appending to it. Each job returns its main
table, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import geo, goal_chance, hierarchy, league, register, sales, text, toc
from quarry.session import scratch_path
from quarry.sources.tables import read_typed


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def eu_publisher_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly EU and global totals (2000-2009) of the publisher with the highest EU total."""
    out = _out(spark, out_dir, "eu_publisher_report")
    raw = read_typed(spark, data_dir, "game_sales")
    report = sales.top_publisher_yearly(raw).select(
        "Publisher", "Year", "EU_sales", "Global_sales"
    )
    _write(report.coalesce(1), f"{out}/yearly")
    return spark.read.parquet(f"{out}/yearly")


def shots_to_games_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce the shot log to one row per game and write it partitioned by season.

    Games are range-partitioned on ``(season, game_id)`` before writing, so
    each task writes one or two season folders instead of every task writing
    a small file into every season.
    """
    out = _out(spark, out_dir, "games")
    games = league.games(read_typed(spark, data_dir, "shots"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write(games.repartitionByRange(n, "season", "game_id"), f"{out}/games", ["season"])
    return spark.read.parquet(f"{out}/games").select(*league.GAME_COLUMNS)


def playoff_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Playoff records of every team and season, and the best teams per season."""
    out = _out(spark, out_dir, "playoff_report")
    games = league.games(read_typed(spark, data_dir, "shots"))
    _write(league.playoff_records(games), f"{out}/playoff_records")
    records = spark.read.parquet(f"{out}/playoff_records")
    _write(league.playoff_best(records), f"{out}/playoff_best")
    return spark.read.parquet(f"{out}/playoff_best")


def regular_season_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regular-season standings and the lowest-points teams of each season."""
    out = _out(spark, out_dir, "regular_season_report")
    games = league.games(read_typed(spark, data_dir, "shots"))
    _write(league.regular_standings(league.game_points(games)), f"{out}/standings")
    standings = spark.read.parquet(f"{out}/standings")
    _write(league.regular_worst(standings), f"{out}/worst")
    return standings


def article_word_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Word counts per language plus the summary answers, each written as a table.

    Tokens are counted once into the word-count table; every summary reads
    that table instead of re-tokenising the articles.
    """
    out = _out(spark, out_dir, "article_word_statistics")
    tokens = text.tokens(read_typed(spark, data_dir, "article_lines"))
    _write(text.word_counts(tokens), f"{out}/word_counts")
    counts = spark.read.parquet(f"{out}/word_counts")
    _write(text.top_words(counts, "English", 10), f"{out}/top_english_words")
    _write(text.top_words(counts, "Finnish", 5, length=5), f"{out}/top_finnish_five_letter_words")
    _write(
        text.longest_frequent_word(counts, "Finnish", 150, strictly_more=True),
        f"{out}/longest_frequent_finnish_word",
    )
    # Mean length over occurrences: sum of count * length over count, per language.
    avg = counts.groupBy("language").agg(
        F.round(
            F.sum(F.col("count") * F.length("word")) / F.sum("count"), 2
        ).alias("average_word_length")
    )
    _write(avg, f"{out}/average_word_length")
    return counts


def anchor_cluster_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refine the reference building's cluster to 3 km, then report its size and
    the share of postal code 33720 among its points."""
    out = _out(spark, out_dir, "anchor_cluster_report")
    cluster = geo.refine_anchor_cluster(geo.points(read_typed(spark, data_dir, "buildings")))
    _write(cluster, f"{out}/cluster")
    members = spark.read.parquet(f"{out}/cluster")
    d = geo.haversine_km(
        F.col(geo.LAT), F.col(geo.LON), F.col("center_lat"), F.col("center_lon")
    )
    # Every member carries the same rounds, k and centre, so one aggregate gives the report.
    report = members.groupBy("rounds", "k", "center_lat", "center_lon").agg(
        F.max(d).alias("radius_km"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("postal_code") == "33720").alias("matching"),
    )
    percent = F.round(
        F.col("matching").cast("decimal(20,0)") * F.lit(100) / F.col("total").cast("decimal(20,0)"), 2
    ).cast("double")
    report = report.select(
        F.lit(geo.ANCHOR_ID).alias("anchor_id"),
        "rounds",
        "k",
        "center_lat",
        "center_lon",
        "radius_km",
        "total",
        "matching",
        percent.alias("percent"),
    )
    _write(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def toc_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate table-of-contents lines, quarantine rejects, report repeated ids
    and write the linked chapter table."""
    out = _out(spark, out_dir, "toc_load")
    lines = read_typed(spark, data_dir, "toc_lines")
    _write(toc.rejects(lines), f"{out}/rejects")
    accepted = toc.ingest(lines)
    _write(accepted, f"{out}/accepted")
    accepted = spark.read.parquet(f"{out}/accepted")
    _write(toc.repeated_ids(accepted), f"{out}/repeated_ids")
    _write(toc.chapter_table(accepted), f"{out}/chapters")
    return spark.read.parquet(f"{out}/chapters")


def toc_outline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate table-of-contents lines and write every file's outline.

    Rejected lines and chapters left out because their parents loop are
    written beside it.
    """
    out = _out(spark, out_dir, "toc_outline")
    lines = read_typed(spark, data_dir, "toc_lines")
    _write(toc.rejects(lines).select("file_name", "line_no", "line"), f"{out}/rejects")
    table = toc.chapter_table(toc.ingest(lines))
    # Ids are unique within a file only.
    parent = F.when(F.col("parent_id").isNotNull(), F.struct("file_name", F.col("parent_id").alias("id")))
    _write(table.withColumns({"id": F.struct("file_name", "id"), "parent_id": parent}), f"{out}/chapters")
    nodes = spark.read.parquet(f"{out}/chapters")
    _write(hierarchy.cycles(nodes).select("id.file_name", "id.id", "on_cycle"), f"{out}/looping_chapters")
    outline = hierarchy.contents(nodes, per=["file_name"])
    _write(outline.select("file_name", "id.id", "position", "depth", "line"), f"{out}/outline")
    return spark.read.parquet(f"{out}/outline")


def shot_goal_chance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Goal chance of every shot attempt, with the models' losses on unseen seasons and a calibration table beside it."""
    out = _out(spark, out_dir, "goal_chance")
    _write(goal_chance.goal_chances(read_typed(spark, data_dir, "shots")), f"{out}/chances")
    chances = spark.read.parquet(f"{out}/chances")
    _write(goal_chance.log_losses(chances), f"{out}/log_losses")
    _write(goal_chance.calibration(chances).coalesce(1), f"{out}/calibration")
    return chances


def sales_market_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional sales in 2000-2009 by platform, genre and year, with subtotals at every level."""
    out = _out(spark, out_dir, "sales_market_report")
    _write(sales.market_report(read_typed(spark, data_dir, "game_sales")), f"{out}/market")
    return spark.read.parquet(f"{out}/market")


def building_register_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the register of buildings, and beside it those without a location and those with several."""
    out = _out(spark, out_dir, "building_register")
    _write(register.building_register(read_typed(spark, data_dir, "buildings")), f"{out}/register")
    buildings = spark.read.parquet(f"{out}/register")
    _write(buildings.where("n_locations = 0"), f"{out}/without_location")
    _write(buildings.where("n_locations > 1"), f"{out}/several_locations")
    return buildings
