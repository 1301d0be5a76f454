"""The Parquet event store: one folder per game, Season=<year>/Game_ID=<id>/.

Two generations of files share that layout. Files written by write_event_store
keep the season and game only in the folder names (Spark partition columns).
Files of the older per-game writer carry all columns inside the file, in one of
two schemas (DOUBLE or BIGINT scores, with or without shot_distance).

The streaming ingest keeps its store by batch instead (write_event_batch): a
folder per batch, with the newest rows of every game that the batch touched.

read_event_store is the fast path for stores written here. scan_event_store
reads any mix: shard_health lists and probes the files inside Spark tasks, each
schema variant is read with one scan of the folder and an explicit schema,
conformed, and the variants are stacked. Damaged files are skipped and reported
instead of failing the job. Healthy files are never listed on the driver: a scan
leaves out, by file metadata, the damaged files and those of other variants.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clockline.operators.ordering import ordered_small
from clockline.operators.conform import conform_schema
from clockline.schemas import EVENT_COLUMNS, EVENT_SCHEMA

STORE_KEYS = ["Season", "Game_ID"]
# Folder column of tables written by batch.
BATCH = "_batch"
SCORE_COLUMNS = ["score_home", "score_away", "score_home_ff", "score_away_ff"]
# Schema of the data columns inside files written by write_event_store.
STORE_FILE_SCHEMA = T.StructType([f for f in EVENT_SCHEMA.fields if f.name not in ("game_id", "Season")])
# Folder-derived keys of a store file.
_SEASON_DIR = r"(?:Season|playoff_year)=([^/]+)"
_GAME_DIR = r"(?i)game_id=([^/]+)"
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

#: Writer options for one small file per game. On local disks, Hadoop by default writes a checksum file beside
#: each file and starts a process for every permission it sets, which takes longer than the rows. Other storage ignores them.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("id_column", T.StringType()),
        T.StructField("score_type", T.StringType()),
        T.StructField("has_shot_distance", T.BooleanType()),
        T.StructField("has_season", T.BooleanType()),
        T.StructField("rows", T.LongType()),
    ]
)


def write_event_store(events: DataFrame, root: str, by_game: bool = False) -> None:
    """Write event rows under root, partitioned by season and game.

    Dynamic partition overwrite replaces exactly the game folders present in
    `events` and leaves every other game unchanged; an empty input writes
    nothing. Each game's folder is swapped in by the job commit, so a game is
    either complete or absent. The rebalance lets adaptive execution split a
    very large game over several tasks (several files in its folder). Rows that
    lie together by game already (`by_game`) are written as they lie.
    """
    rows = events.select(*EVENT_COLUMNS).withColumnRenamed("game_id", "Game_ID")
    (
        (rows if by_game else rows.hint("rebalance", *STORE_KEYS))
        .write.partitionBy(*STORE_KEYS)
        .options(**SMALL_FILES)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(root)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of a table; a replayed batch replaces its own folder only."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.partitionBy(BATCH)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def write_event_batch(events: DataFrame, root: str, batch_id: int) -> None:
    """Write all rows of the games in `events`, which from now on replace those of earlier batches.

    Files hold many games each, so the cost follows the rows, not the games.
    Only read_event_store leaves out the rows replaced; other readers see them too.
    """
    write_batch(events.select(*EVENT_COLUMNS).withColumnRenamed("game_id", "Game_ID"), root, batch_id)


def read_event_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The event rows of one batch."""
    return spark.read.schema(_store_schema()).parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}").withColumnRenamed("Game_ID", "game_id").select(*EVENT_COLUMNS)


def newest_batch(rows: DataFrame, game: str = "game_id") -> DataFrame:
    """Each game's rows from the newest batch that has any."""
    newest = rows.groupBy(game).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [game, BATCH], "left_semi").drop(BATCH)


def append_by_season(events: DataFrame, root: str) -> None:
    """Bulk load: append event rows to a folder partitioned by Season only.

    Append never removes or rewrites rows already there; loading the same rows
    twice stores them twice. The game id stays inside the files.
    """
    (
        events.select(*EVENT_COLUMNS)
        .hint("rebalance", "Season")
        .write.partitionBy("Season")
        .mode("append")
        .parquet(root)
    )


def read_season_store(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder written by append_by_season, with event-table types."""
    schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "Season"] + [EVENT_SCHEMA["Season"]])
    reader = spark.read.schema(schema).option("basePath", root).option("pathGlobFilter", "*.parquet")
    return reader.parquet(root).select(*EVENT_COLUMNS)


def _store_schema() -> T.StructType:
    return T.StructType(
        list(STORE_FILE_SCHEMA.fields)
        + [T.StructField("Season", T.LongType()), T.StructField("Game_ID", T.StringType())]
    )


@contextmanager
def listing_by_season(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, tables are listed with one task per season, not with one job per season and one task per game."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 1)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_event_store(spark: SparkSession, root: str) -> DataFrame:
    """Read a store written by write_event_store or write_event_batch, ids kept as text.

    Only '*.parquet' files are read, so a leftover partial write of another writer is ignored.
    """
    reader = spark.read.schema(_store_schema()).option("basePath", root).option("pathGlobFilter", "*.parquet")
    with listing_by_season(spark):
        df = reader.parquet(root)
    if BATCH in df.columns:
        df = newest_batch(df, "Game_ID")
    return df.withColumnRenamed("Game_ID", "game_id").select(*EVENT_COLUMNS)


def _storage(root: str):
    """The file system of a folder as pyarrow opens it, and the folder's path there."""
    import pyarrow.fs as pafs

    for hadoop, arrow in (("file:/", "file:///"), ("s3a:/", "s3:/"), ("s3n:/", "s3:/")):  # the same place in pyarrow's spelling
        if root.startswith(hadoop) and not root.startswith("file://"):
            root = arrow + root[len(hadoop) :]
    fs, path = pafs.FileSystem.from_uri(root)
    return fs, path.rstrip("/")


def _opens(root: str) -> bool:
    """Whether tasks can open the storage themselves; other storage is read through Spark only."""
    try:
        _storage(root)
    except (ValueError, OSError, ImportError, NotImplementedError):
        return False
    return True


def _is_hidden(path: str) -> bool:
    # Names that Spark's readers leave out as well.
    return any((n.startswith("_") and "=" not in n) or n.startswith(".") for n in path.split("/"))


def _entries(fs, base: str, path: str, recursive: bool) -> list[tuple[str, int | None]]:
    """Entries below base/path as (path relative to base, size); folders have no size, and none are listed if recursive."""
    import pyarrow.fs as pafs

    found = fs.get_file_info(pafs.FileSelector(f"{base}/{path}".rstrip("/"), recursive=recursive))
    files = [(f.path[len(base) :].lstrip("/"), f.size if f.is_file else None) for f in found]
    return [(p, n) for p, n in files if not _is_hidden(p) and (p.endswith(".parquet") if n is not None else not recursive)]


def _files_through_spark(spark: SparkSession, root: str) -> DataFrame:
    """(path, size) from the file index that Spark builds for any scan, for storage that only Spark opens."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    base = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    paths = [re.sub(_SCHEME, "", uri).removeprefix(base) for uri in reader.load(root).inputFiles()]
    return spark.createDataFrame([(p, None) for p in paths], "path string, size long")


def store_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, size) of every '*.parquet' file under root, relative to it, zero-byte files included.

    The driver sees the names directly under root only (a store's seasons);
    tasks list what lies below. Raises FileNotFoundError if root is missing.
    """
    if not _opens(root):
        return _files_through_spark(spark, root)
    fs, base = _storage(root)
    kind = fs.get_file_info(base)
    if kind.is_file:  # a table may be one file
        return spark.createDataFrame([("", kind.size)], "path string, size long")
    spread = 2 * spark.sparkContext.defaultParallelism
    listing = spark.createDataFrame(_entries(fs, base, "", recursive=False), "path string, size long")
    for recursive in (False, True):

        def below(batches, recursive=recursive):
            fs, base = _storage(root)
            for pdf in batches:
                out = []
                for path, size in zip(pdf["path"], pdf["size"]):
                    out += [(path, size)] if size == size and size is not None else _entries(fs, base, path, recursive)
                yield pd.DataFrame(out, columns=["path", "size"]).astype({"path": "object", "size": "Int64"})

        listing = listing.repartition(spread, "path").mapInPandas(below, "path string, size long")
    return listing


def list_store_files(spark: SparkSession, root: str) -> DataFrame:
    """Every '*.parquet' file under root: path relative to root, size, and Season and game_id from the folder names."""
    return _with_keys(store_files(spark, root))


def _with_keys(files: DataFrame) -> DataFrame:
    season = F.regexp_extract("path", _SEASON_DIR, 1).try_cast("long")
    game = F.nullif(F.regexp_extract("path", _GAME_DIR, 1), F.lit(""))
    return files.withColumns({"Season": season, "game_id": game})


def _inspect(pf) -> dict:
    """Readability and schema variant of an opened Parquet file."""
    import pyarrow as pa

    if pf.metadata.num_row_groups < 1:
        raise ValueError("no row group")
    schema = pf.schema_arrow
    pf.read_row_group(0, columns=[schema.names[0]])
    names = schema.names
    score = schema.field("score_home").type if "score_home" in names else None
    if score is None:
        score_type = None
    elif pa.types.is_floating(score):
        score_type = "DOUBLE"
    elif pa.types.is_integer(score):
        score_type = "BIGINT"
    else:
        score_type = str(score).upper()
    return {
        "readable": True,
        "id_column": "game_id" if "game_id" in names else ("Game_ID" if "Game_ID" in names else None),
        "score_type": score_type,
        "has_shot_distance": "shot_distance" in names,
        "has_season": "Season" in names,
        "rows": int(pf.metadata.num_rows),
    }


def _unreadable(path: str, size: int | None) -> dict:
    return {"path": path, "size": size, "readable": False, "id_column": None, "score_type": None,
            "has_shot_distance": None, "has_season": None, "rows": None}


def _probed(rows: list[dict]) -> pd.DataFrame:
    # Whole numbers that may be missing.
    return pd.DataFrame(rows, columns=[f.name for f in PROBE_SCHEMA.fields]).astype({"size": "Int64", "rows": "Int64"})


def _probe_by_footer(root: str):
    """Open each file where it lies and read only its footer and first column chunk."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    def probe(batches):
        fs, base = _storage(root)
        for pdf in batches:
            out = []
            for path, size in zip(pdf["path"], pdf["size"]):
                row = _unreadable(path, size)
                # Storage errors fail the task, so that Spark tries again.
                with fs.open_input_file(f"{base}/{path}".rstrip("/")) as f:
                    try:
                        row.update(_inspect(pq.ParquetFile(f)))
                    except Exception:
                        # Damage only if all bytes arrive and still do not decode.
                        f.seek(0)
                        with suppress(pa.ArrowException, OSError, ValueError):
                            row.update(_inspect(pq.ParquetFile(pa.BufferReader(f.read()))))
                out.append(row)
            yield _probed(out)

    return probe


def _probe_by_content(batches):
    """Probe files from their bytes, as delivered by the binary-file source."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            row = _unreadable(path, len(content))
            with suppress(pa.ArrowException, OSError, ValueError):
                row.update(_inspect(pq.ParquetFile(io.BytesIO(content))))
            out.append(row)
        yield _probed(out)


def shard_health(spark: SparkSession, root: str, probe: str | None = None) -> DataFrame:
    """One row per store file: path, size, Season, game_id, readable, and its schema variant.

    A file is readable when it opens as Parquet, has a row group and the first
    column of that group decodes. Listing and probing run inside tasks. With
    probe="footer" each file is opened where it lies and only its footer and
    first column chunk are read. With probe="content", for storage that tasks
    cannot open themselves, files are probed from the bytes of Spark's
    binary-file source; zero-byte files, which that source omits, count as
    unreadable. By default the storage decides.
    """
    probe = probe or ("footer" if _opens(root) else "content")
    files = store_files(spark, root) if probe == "footer" else _files_through_spark(spark, root)
    if probe == "footer":
        return _with_keys(files.repartition(2 * spark.sparkContext.defaultParallelism, "path").mapInPandas(_probe_by_footer(root), PROBE_SCHEMA))
    base = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    local = F.regexp_replace("path", _SCHEME, "")
    contents = reader.load(root).select(F.when(F.startswith(local, F.lit(base)), F.substr(local, F.lit(len(base) + 1))).otherwise(local).alias("path"), "content")
    found = contents.mapInPandas(_probe_by_content, PROBE_SCHEMA).drop("size")
    return _with_keys(files.join(found, "path", "left").withColumn("readable", F.coalesce("readable", F.lit(False))))


def _variant_schema(id_column: str | None, score_type: str, has_shot_distance: bool) -> T.StructType:
    fields = []
    for f in EVENT_SCHEMA.fields:
        if f.name == "game_id":
            if id_column:
                fields.append(T.StructField(id_column, T.StringType()))
            continue
        if f.name == "Season" and not id_column:
            continue
        if f.name == "shot_distance" and not has_shot_distance:
            continue
        if f.name in SCORE_COLUMNS and score_type == "BIGINT":
            fields.append(T.StructField(f.name, T.LongType()))
            continue
        fields.append(f)
    if not id_column:
        fields += [T.StructField("Season", T.LongType()), T.StructField("Game_ID", T.StringType())]
    return T.StructType(fields)


class NoReadableFilesError(FileNotFoundError):
    """The store holds no file, or no readable file."""


def file_is(root: str, paths: list[str]) -> F.Column:
    """Whether a scanned row comes from one of these files under root. Spark checks this before it opens a file."""
    uris = [f"{root.rstrip('/')}/{p}".rstrip("/") for p in paths]
    # Spark names local files with one slash and may escape characters.
    uris = ["file:" + u if u.startswith("/") else re.sub("^file:/+", "file:/", u) for u in uris]
    return F.col("_metadata.file_path").isin(sorted({*uris, *(quote(u, safe="/:=") for u in uris)}))


def scan_event_store(spark: SparkSession, root: str, health: DataFrame | None = None) -> DataFrame:
    """All readable files of a store as one event table, despite drifting schemas.

    Each schema variant is one scan of root with an explicit schema (ids stay
    text with leading zeros). The most common variant needs no list of files:
    its scan leaves out damaged files and files of other variants. Those are
    named by file name where the name belongs to one variant only, as with
    writers that number their files, else by path. Files that hold the game id
    take it from their contents, files written by write_event_store from their
    folders.
    """
    health = health if health is not None else shard_health(spark, root)
    kind = F.struct("id_column", "score_type", "has_shot_distance")
    files = health.select("path", "size", "readable", F.element_at(F.split("path", "/"), -1).alias("name"), F.when(F.col("readable"), kind).alias("kind"))
    counts = files.groupBy("kind").agg(F.count("*").alias("n")).collect()
    kinds = [r["kind"] for r in sorted(counts, key=lambda r: (-r["n"], str(r["kind"]))) if r["kind"] is not None]
    if not kinds:
        raise NoReadableFilesError(f"no {'readable ' if counts else ''}Parquet files under {root}")
    # Zero-byte files are never opened by Spark.
    damaged = [r["path"] for r in files.where(~F.col("readable") & (F.coalesce("size", F.lit(1)) > 0)).select("path").collect()]
    names: dict[int, list[str]] = {}
    paths: dict[int, list[str]] = {}
    if len(kinds) > 1:
        number = reduce(lambda c, i: c.when(F.col("kind") == _struct(kinds[i]), i), range(1, len(kinds)), F.when(F.col("kind") == _struct(kinds[0]), 0))
        numbered = files.where("readable").select("path", "name", number.alias("number"))
        shared = numbered.groupBy("name").agg(F.min("number").alias("low"), F.max("number").alias("high"))
        for r in shared.where("low = high and low > 0").collect():
            names.setdefault(r["low"], []).append(r["name"])
        mixed = numbered.join(shared.where("low < high").select("name"), "name", "left_semi")
        for r in mixed.where("number > 0").collect():
            paths.setdefault(r["number"], []).append(r["path"])
    frames = []
    for i, variant in enumerate(kinds):
        schema = _variant_schema(variant["id_column"], variant["score_type"] or "DOUBLE", bool(variant["has_shot_distance"]))
        reader = spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
        # Without partition discovery, no folder name can take a column's place.
        reader = reader.option("recursiveFileLookup", "true") if variant["id_column"] else reader.option("basePath", root)
        name = F.col("_metadata.file_name")
        if i:
            wanted = name.isin(names.get(i, [])) | file_is(root, paths.get(i, []))
        else:
            wanted = ~name.isin(sum(names.values(), [])) & ~file_is(root, sum(paths.values(), []))
        frames.append(conform_schema(reader.parquet(root).where(wanted & ~file_is(root, damaged))))
    return reduce(DataFrame.union, frames)


def _struct(row) -> F.Column:
    types = {"id_column": "string", "score_type": "string", "has_shot_distance": "boolean"}
    return F.struct(*[F.lit(row[n]).cast(t).alias(n) for n, t in types.items()])


def skipped_sample(health: DataFrame, n: int = 8) -> DataFrame:
    """Paths of the first n unreadable files, in byte order."""
    return health.where(~F.col("readable")).select("path").orderBy("path").limit(n)


def schema_drift_report(health: DataFrame) -> DataFrame:
    """Readable files and their rows per schema variant."""
    return (
        health.where("readable")
        .groupBy("id_column", "score_type", "has_shot_distance")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("long").alias("rows"))
    ).transform(lambda d: ordered_small(d, "id_column", "score_type", "has_shot_distance"))


def store_keys(health: DataFrame, readable_only: bool = False) -> DataFrame:
    """Stored (Season, game_id) keys from file folders; only readable files if asked.

    By default a game counts as stored when any file exists for it, so a damaged
    game stays skipped until a repair run (readable_only=True) rewrites it.
    """
    files = health.where("readable") if readable_only else health
    return files.where(F.col("Season").isNotNull() & F.col("game_id").isNotNull()).select("Season", "game_id").distinct()


def dataset_coverage(events: DataFrame, health: DataFrame | None = None) -> DataFrame:
    """Games, season range and season count of the store rows, with the skipped-file count."""
    cov = events.agg(
        F.count_distinct("game_id").cast("long").alias("n_games"),
        F.min("Season").cast("long").alias("season_from"),
        F.max("Season").cast("long").alias("season_to"),
        F.count_distinct("Season").cast("long").alias("n_seasons"),
    )
    if health is None:
        skipped = F.lit(0).cast("long")
    else:
        skipped = health.agg(F.count_if(~F.col("readable")).cast("long")).scalar()
    return cov.select("*", skipped.alias("skipped_corrupt_parquet"))


