"""Raw feed delivered as JSON lines, and the per-game ingest manifest.

scan_raw_feed parses every line by the declared raw schema. Numeric fields
accept a JSON number or a JSON string holding an integer; lines that are not
one complete JSON object with a game id and playoff year are set aside with
their file, line number and text.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clockline.functions import lenient_integer
from clockline.schemas import RAW_FEED_SCHEMA

# Source field name of each raw-feed column (the rest keep their names).
JSON_FIELD = {"game_id": "gameId", "playoff_year": "playoffYear"}
CORRUPT = "_corrupt_record"


def _json_schema() -> T.StructType:
    # Every field is read as text, so a number and a quoted number arrive alike
    # and are then checked by one grammar; the corrupt-record column flags
    # lines that are not complete JSON.
    fields = [T.StructField(JSON_FIELD.get(f.name, f.name), T.StringType()) for f in RAW_FEED_SCHEMA.fields]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Feed files of JSON lines as (source_file, line_no, line), numbering lines within each file.

    source_file is the file's path relative to `path` (such as
    feed/2018/0041700001.jsonl). Large files are read in splits by many tasks:
    each split numbers its own lines in read order, and a small table with one
    row per split gives the number of lines in the file's earlier splits, so
    no task ever holds a whole file.
    """
    split = ["_file", "_start"]
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    local = lines.withColumn("_n", F.row_number().over(Window.partitionBy(*split).orderBy("_pos")))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        lines.groupBy(*split)
        .agg(F.count(F.lit(1)).alias("_lines"))
        .select(*split, F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    )
    numbered = local.join(offsets, split, "inner")
    path_only = F.regexp_replace("_file", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    base = (urlparse(path).path if ("://" in path or path.startswith("file:")) else path).rstrip("/") + "/"
    relative = F.when(F.startswith(path_only, F.lit(base)), F.substring(path_only, F.lit(len(base) + 1), F.length(path_only)))
    return numbered.select(
        F.coalesce(relative, path_only).alias("source_file"),
        (F.col("_offset") + F.col("_n")).cast("long").alias("line_no"),
        "line",
    )


def scan_raw_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines into raw-feed rows; returns (accepted rows, rejected lines).

    Accepted rows carry source_file, line_no and the raw-feed columns. Rejected
    lines keep source_file, line_no, line and a reason ('malformed' when the
    text is not one JSON object, 'missing_key' when gameId or playoffYear is absent).
    Whole numbers may arrive as JSON numbers in any notation, or as text of digits.
    """
    strict = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = lines.withColumn("j", F.from_json("line", _json_schema(), strict))
    # The parser stops after one value: what follows it shows only inside a list and an object.
    listed = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<struct<gameId string>>", strict)
    nested = F.from_json(F.concat(F.lit('{"r":'), "line", F.lit("}")), f"r string, {CORRUPT} string", strict)
    alone = (F.size(listed) == 1) & listed[0].isNotNull() & nested[CORRUPT].isNull()
    # Read as numbers, fields in quotes are null: only a JSON number may be written as 7.0 or 1e1.
    whole = [f for f in RAW_FEED_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]
    numbers = F.from_json("line", T.StructType([T.StructField(JSON_FIELD.get(f.name, f.name), T.DoubleType()) for f in whole]), strict)
    typed = []
    for f in RAW_FEED_SCHEMA.fields:
        name = JSON_FIELD.get(f.name, f.name)
        src, number = F.col("j").getField(name), numbers.getField(name)
        if isinstance(f.dataType, T.StringType):
            typed.append(src.alias(f.name))
        else:
            written_out = F.when(src.rlike("[.eE]") & (number == F.floor(number)), number.try_cast("long"))
            typed.append(F.coalesce(lenient_integer(src), written_out).try_cast(f.dataType).alias(f.name))
    rows = parsed.select("source_file", "line_no", "line", F.col(f"j.{CORRUPT}").alias("_bad"), (F.col("j").isNull() | ~F.coalesce(alone, F.lit(False))).alias("_null"), *typed)
    malformed = F.col("_null") | F.col("_bad").isNotNull()
    missing = F.col("game_id").isNull() | F.col("playoff_year").isNull()
    reason = F.when(malformed, F.lit("malformed")).when(missing, F.lit("missing_key"))
    tagged = rows.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select(
        "source_file", "line_no", *[f.name for f in RAW_FEED_SCHEMA.fields]
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return accepted, rejected


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append set-aside rows to a quarantine table."""
    rejected.write.mode("append").parquet(path)


def manifest_counts(raw: DataFrame) -> DataFrame:
    """Raw rows received per game, exact repeats included: (playoff_year, gameId, rowCount)."""
    return raw.groupBy(
        F.col("playoff_year").cast("long").alias("playoff_year"), F.col("game_id").alias("gameId")
    ).agg(F.count(F.lit(1)).alias("rowCount"))


def write_manifest(counts: DataFrame, root: str) -> None:
    """Append one JSON record {gameId, rowCount, written_at} per game, filed by playoff year."""
    (
        counts.withColumn("written_at", F.current_timestamp())
        .write.partitionBy("playoff_year")
        .mode("append")
        .json(root)
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Latest manifest record of every game: (playoff_year, gameId, rowCount)."""
    schema = "gameId string, rowCount long, written_at timestamp, playoff_year long"
    records = spark.read.schema(schema).option("basePath", root).json(root)
    return records.groupBy("playoff_year", "gameId").agg(
        F.max_by("rowCount", "written_at").cast("long").alias("rowCount")
    )
