"""Table readers with the documented schemas.

Inputs are one Parquet file (or folder) per table under a data folder. Passing
an explicit schema skips inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The documented 15 columns of the shot log, in stored order.
SHOTS_SCHEMA = StructType(
    [
        StructField("shotID", LongType()),
        StructField("homeTeamCode", StringType()),
        StructField("awayTeamCode", StringType()),
        StructField("season", IntegerType()),
        StructField("isPlayOffGame", IntegerType()),
        StructField("game_id", LongType()),
        StructField("time", IntegerType()),
        StructField("period", IntegerType()),
        StructField("team", StringType()),
        StructField("location", StringType()),
        StructField("event", StringType()),
        StructField("homeTeamGoals", IntegerType()),
        StructField("awayTeamGoals", IntegerType()),
        StructField("homeTeamWon", IntegerType()),
        StructField("shotType", StringType()),
    ]
)

# The sales export as delivered: the release year is text ("N/A" when unknown).
SALES_SCHEMA = StructType(
    [
        StructField("Rank", LongType()),
        StructField("Name", StringType()),
        StructField("Platform", StringType()),
        StructField("Year", StringType()),
        StructField("Genre", StringType()),
        StructField("Publisher", StringType()),
        StructField("NA_Sales", DoubleType()),
        StructField("EU_Sales", DoubleType()),
        StructField("JP_Sales", DoubleType()),
        StructField("Other_Sales", DoubleType()),
        StructField("Global_Sales", DoubleType()),
    ]
)

ARTICLE_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("folder", StringType()),
        StructField("file_name", StringType()),
        StructField("article_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("text", StringType()),
    ]
)

BUILDINGS_SCHEMA = StructType(
    [
        StructField("building_id", StringType()),
        StructField("postal_code", StringType()),
        StructField("street", StringType()),
        StructField("house_number", StringType()),
        StructField("municipality", StringType()),
        StructField("latitude_wgs84", DoubleType()),
        StructField("longitude_wgs84", DoubleType()),
    ]
)

TOC_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

CHAPTERS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("length", IntegerType()),
        StructField("parent_id", StringType()),
        StructField("ord", LongType()),
    ]
)

CHAPTER_STATES_SCHEMA = StructType([StructField("id", StringType()), StructField("is_open", BooleanType())])

EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

#: Search requests, from the ``benchmark`` table.
REQUESTS_SCHEMA = StructType([StructField("item_id", LongType()), StructField("text", StringType())])

SCHEMAS = {
    "shots": SHOTS_SCHEMA,
    "game_sales": SALES_SCHEMA,
    "article_lines": ARTICLE_LINES_SCHEMA,
    "buildings": BUILDINGS_SCHEMA,
    "toc_lines": TOC_LINES_SCHEMA,
    "chapters": CHAPTERS_SCHEMA,
    "chapter_states": CHAPTER_STATES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir``; with ``schema`` nothing is inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its documented schema."""
    return read_table(spark, data_dir, name, SCHEMAS[name])


def read_sales_csv(
    spark: SparkSession, path: str, schema: StructType | None = SALES_SCHEMA, null_value: str = "\\N"
) -> DataFrame:
    """Read the sales CSV export (header line, comma separated).

    With a schema (the default) nothing is inferred; ``schema=None`` infers
    types, which costs an extra pass over the files. Text is kept exactly as
    written: publishers that differ only by a trailing space are different
    publishers, so no whitespace is trimmed. A quote inside a quoted field is
    doubled; ``null_value`` stands for NULL, and empty text stays empty. Line breaks inside a field
    aren't supported, since reading them would keep Spark from splitting files.
    """
    options = dict(
        header=True,
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
        nullValue=null_value,
    )
    if schema is None:
        return spark.read.csv(path, inferSchema=True, **options)
    return spark.read.csv(path, schema=schema, **options)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream.

    A table stored as a single Parquet file is addressed through a glob so the
    file source can list it (the source rejects a plain file path); a table
    stored as a folder of files streams file by file.
    """
    path = table_path(data_dir, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
