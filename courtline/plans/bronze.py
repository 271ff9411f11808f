"""Bronze stage: paged API responses to landed raw snapshots.

A paging run first probes the page count, then requests every page. A page is
*landable* when the response is 200 and its whole body parses as JSON with a
``data`` array; the probe only announces the page count and is never landed.
Landing concatenates the records of the landed pages of a run into a dated
raw snapshot and reports the pages that could not be landed, so that they can
be fetched again. ``read_snapshots`` reads the landed files back for the silver load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.schemas import PLAYER_RECORD_SCHEMA, STAT_RECORD_SCHEMA
from courtline.operators.flatten import ColumnNameClash
from courtline.sources import storage

# The response envelope: records stay raw JSON text until a reader applies a schema.
PAGE_ENVELOPE = "struct<data: array<string>, meta: struct<total_pages: bigint>>"
RUN_COLUMNS = ["run_id", "endpoint", "season", "page"]
SNAPSHOT_FOLDERS = ["dataset", "season", "snapshot_date"]
#: Beside the snapshots: which run each of them holds and when it landed, and the failed pages of every landing.
LANDED, FAILED = "_landed", "_failed_pages"
#: What Spark's JSON reader accepts although JSON does not.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Pages with the parsed envelope ``doc`` and flags ``landable`` and ``landed``.

    Spark's JSON reader ignores text after a complete value. So the body is read
    as the only element of an array and as the only field of an object: no text
    after it can complete both.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{PAGE_ENVELOPE}>", STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "body string", STRICT_JSON)
    doc = F.when((F.size(listed) == 1) & held["body"].isNotNull(), F.get(listed, F.lit(0)))
    landable = (F.col("status_code") == 200) & F.col("doc.data").isNotNull()
    return (
        pages.withColumn("doc", doc)
        .withColumn("landable", F.coalesce(landable, F.lit(False)))
        .withColumn("landed", F.col("page").isNotNull() & F.col("landable"))
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Requests whose response cannot be landed, probes included, with the reason."""
    return _failures(parse_envelopes(pages))


def _failures(parsed: DataFrame) -> DataFrame:
    reason = F.when(F.col("status_code") != 200, F.lit("http")).otherwise(F.lit("unparsable"))
    return (
        parsed.filter(~F.col("landable"))
        .select("run_id", "endpoint", "season", "page", "requested_at", "status_code", reason.alias("reason"))
    )


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Per run: announced page count, pages requested, landed and failed, records, missing pages.

    One aggregation per run; the list of missing pages is the announced range
    minus the landed page numbers (page 0 does not stand in for page 1).
    """
    parsed = parse_envelopes(pages)
    per_run = parsed.groupBy("run_id").agg(
        F.max("endpoint").alias("endpoint"),
        F.max("season").alias("season"),
        F.max(F.when(F.col("page").isNull(), F.col("doc.meta.total_pages"))).alias("total_pages"),
        F.count("page").alias("pages_requested"),
        F.count(F.when(F.col("landed"), F.lit(1))).alias("pages_ok"),
        F.sum(F.when(F.col("landed"), F.size("doc.data"))).cast("bigint").alias("records"),
        F.collect_set(F.when(F.col("landed"), F.col("page"))).alias("_landed_pages"),
    )
    announced = F.when(
        F.col("total_pages") >= 1, F.sequence(F.lit(1).cast("bigint"), F.col("total_pages"))
    ).otherwise(F.array().cast("array<bigint>"))
    return per_run.select(
        "run_id", "endpoint", "season", "total_pages", "pages_requested", "pages_ok",
        (F.col("pages_requested") - F.col("pages_ok")).alias("pages_failed"),
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
        F.array_sort(F.array_except(announced, F.col("_landed_pages"))).alias("missing_pages"),
    )


def utc_wall_clock(ts: Column) -> Column:
    """An instant shifted so that formatting in the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def snapshot_name(endpoint: Column, season: Column, day: Column) -> Column:
    """Raw snapshot file name: ``stats-season<season>-<day>.json`` or ``players-<day>.json``."""
    return F.when(
        endpoint == F.lit("stats"), F.concat(F.lit("stats-season"), season.cast("string"), F.lit("-"), day, F.lit(".json"))
    ).otherwise(F.concat(F.lit("players-"), day, F.lit(".json")))


def landed_runs(parsed: DataFrame) -> DataFrame:
    """Per run: the day that dates its snapshot, its last request, and whether the snapshot is to hold it.

    A snapshot is dated by the UTC day of the run's first request. Of several
    runs of one snapshot the one that began last is held; a run that landed no
    page never replaces one that did.
    """
    runs = parsed.groupBy("run_id").agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("landed_at"),
        F.max("endpoint").alias("_endpoint"), F.max("season").alias("_season"), F.max("landed").alias("_landed"))
    runs = runs.where("_landed").withColumn("snapshot_date", F.date_format(utc_wall_clock(F.col("first_at")), "yyyyMMdd"))
    later_first = Window.partitionBy("_endpoint", "_season", "snapshot_date").orderBy(F.desc("first_at"), F.desc("run_id"))
    return runs.select("run_id", "snapshot_date", "landed_at", (F.row_number().over(later_first) == 1).alias("newest"))


def _replace_snapshots(rows: DataFrame, path: str) -> DataFrameWriter:
    """A writer that replaces the snapshots among ``rows`` and leaves every other one alone."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SNAPSHOT_FOLDERS).option("path", path)


def land_api_snapshots(pages: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Land every run's records under ``root`` and return (landed records, failed pages).

    Records are written as JSON lines under ``dataset=/season=/snapshot_date=``, so
    landing again on the same day replaces that day's snapshot. Which run a
    snapshot holds, and when that ended, is noted in ``<root>/_landed``; the failed pages are
    added to ``<root>/_failed_pages``, with the time of the landing. Bodies are parsed
    once, into a table that lives as long as the landing.
    """
    with storage.Scratch(pages.sparkSession, "landing") as scratch:
        parsed = scratch.stage(parse_envelopes(pages).select(
            *RUN_COLUMNS, "requested_at", "status_code", "landable", "landed", F.col("doc.data").alias("data")), "pages")
        held = parsed.where("landed").join(landed_runs(parsed), "run_id").withColumn(
            "snapshot", snapshot_name(F.col("endpoint"), F.col("season"), F.col("snapshot_date")))
        newest = held.where("newest").withColumn("dataset", F.col("endpoint"))
        _replace_snapshots(newest.select(F.explode("data").alias("record"), *SNAPSHOT_FOLDERS), root).format("text").save()
        notes = newest.groupBy(*SNAPSHOT_FOLDERS).agg(
            F.max("snapshot").alias("source_file"), F.max("run_id").alias("run_id"), F.max("landed_at").alias("landed_at"))
        _replace_snapshots(notes, f"{root}/{LANDED}").format("parquet").save()
        failed = storage.stage(_failures(parsed), "failed-pages")
        failed.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/{FAILED}")
        records = held.select(*RUN_COLUMNS, "snapshot", F.posexplode("data").alias("position", "record")).select(
            *RUN_COLUMNS, F.col("position").cast("int").alias("position"),
            F.from_json("record", "id bigint").getField("id").alias("record_id"), "snapshot")
        return storage.stage(records, "landed-records"), failed


def read_snapshots(spark: SparkSession, root: str, dataset: str = "stats", schema: T.StructType = STAT_RECORD_SCHEMA) -> DataFrame:
    """The records of a dataset's landed snapshot files, with ``source_file`` and ``landed_at``.

    Declared fields are read like those of ``parse_records``. A file is traced to
    its snapshot by the folders that hold it; ``source_file`` is the snapshot's name and
    ``landed_at`` the time of its run's last request. Only the folders of ``dataset`` are read.
    """
    folders = T.StructType([T.StructField(name, T.StringType()) for name in SNAPSHOT_FOLDERS])
    raw = spark.read.schema(T.StructType([*_as_text(schema).fields, *folders.fields])).json(root)
    note = T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("run_id", T.LongType()), T.StructField("landed_at", T.TimestampType())])
    notes = spark.read.schema(T.StructType([*note.fields, *folders.fields])).parquet(f"{root}/{LANDED}").alias("notes")
    own = raw.where(F.col("dataset") == F.lit(dataset)).alias("own")
    same = F.lit(True)
    for name in SNAPSHOT_FOLDERS:
        same = same & F.col(f"own.{name}").eqNullSafe(F.col(f"notes.{name}"))
    values = [_converted(F.col(f"own.{f.name}"), f.dataType).alias(f.name) for f in schema.fields]
    return own.join(notes, same).select(*values, "notes.source_file", "notes.landed_at")


def _as_text(dtype: T.DataType) -> T.DataType:
    """The type with every scalar read as text; arrays and maps stay as they are."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dtype.fields])
    return dtype if isinstance(dtype, (T.ArrayType, T.MapType)) else T.StringType()


def _converted(value: Column, dtype: T.DataType) -> Column:
    """Give values read by ``_as_text`` their types; NULL where a value does not convert."""
    if isinstance(dtype, T.StructType):
        fields = [_converted(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.LongType):  # 3.0 is a whole number, 3.5 is none
        number = value.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return value if isinstance(dtype, (T.ArrayType, T.MapType, T.StringType)) else value.try_cast(dtype)


def _landed_json(pages: DataFrame, endpoint: str) -> DataFrame:
    """The raw records of one endpoint's landed pages."""
    landed = parse_envelopes(pages.filter(F.col("endpoint") == F.lit(endpoint))).filter("landed")
    return landed.select("run_id", "page", F.explode("doc.data").alias("record"))


def _typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    read = records.select(F.from_json("record", _as_text(schema)).alias("r"), "run_id", "page")
    return read.select(*[_converted(F.col("r").getField(f.name), f.dataType).alias(f.name) for f in schema.fields], "run_id", "page")


def parse_records(pages: DataFrame, endpoint: str, schema) -> DataFrame:
    """Records of the landed pages of one endpoint, read against a declared schema.

    Every declared field takes the record's value, converted where it can be
    (``"12"`` and ``12.0`` are whole numbers); a field that is absent, null
    or of a type that does not convert is NULL, an absent object is a NULL
    struct, and undeclared fields are ignored.
    """
    return _typed_records(_landed_json(pages, endpoint), schema)


def parse_stat_records(pages: DataFrame) -> DataFrame:
    """Landed stats records as nested rows of the declared stats schema."""
    return parse_records(pages, "stats", STAT_RECORD_SCHEMA)


def parse_player_records(pages: DataFrame) -> DataFrame:
    """Landed player records as nested rows of the declared player schema."""
    return parse_records(pages, "players", PLAYER_RECORD_SCHEMA)


def route_landing_files(listing: DataFrame, folder: str = "landing/") -> DataFrame:
    """Files directly in the landing folder, routed to the stats or players load by name.

    A name goes to ``stats`` when it contains both 'season' and '.json', and to
    ``players`` when it contains both 'player' and '.json' (case-sensitive
    substring tests); a name matching both is routed to both.
    """
    name = F.col("file_name")
    direct = name.isNotNull() & (F.col("path") == F.concat(F.lit(folder), name))
    is_json = name.contains(".json")
    datasets = F.array(
        F.when(name.contains("season") & is_json, F.lit("stats")),
        F.when(name.contains("player") & is_json, F.lit("players")),
    )
    return (
        listing.filter(direct)
        .select("path", "file_name", F.explode(datasets).alias("dataset"), "size_bytes", "modified_at")
        .filter(F.col("dataset").isNotNull())
    )


def _with_added(declared: T.StructType, found: T.StructType, known: tuple[str, ...] = ()) -> T.StructType:
    """The declared fields, then those only found; objects are united field by field."""
    fields = {f.name: f for f in declared.fields}
    names = {n.lower(): n for n in (*fields, *known)}
    for field in found.fields:
        if field.name in fields:
            own = fields[field.name].dataType
            if isinstance(own, T.StructType) and isinstance(field.dataType, T.StructType):
                fields[field.name] = T.StructField(field.name, _with_added(own, field.dataType))
        elif field.name.lower() in names:
            raise ColumnNameClash(f"record field {field.name!r} clashes with {names[field.name.lower()]!r}")
        else:
            fields[field.name] = field
            names[field.name.lower()] = field.name
    return T.StructType(list(fields.values()))


def union_inferred_records(pages: DataFrame, staging: str) -> DataFrame:
    """Landed stats records with every field found in any record, matched by name.

    Declared fields and ``plus_minus`` are read exactly as ``parse_stat_records``
    reads them; any further field a source adds, at the top or inside ``game``,
    ``player`` or ``team``, is kept there, typed by Spark's JSON inference over all
    records. The records are staged once as JSON lines in the new folder
    ``staging`` so that inference runs as a distributed scan. Names are matched
    exactly; a field whose name equals another one apart from case fails the job
    rather than being merged.
    """
    records = _landed_json(pages, "stats")
    records.select("record").write.text(staging)
    found = pages.sparkSession.read.option("columnNameOfCorruptRecord", "_unreadable").json(staging).schema
    found = T.StructType([f for f in found.fields if f.name != "_unreadable"])
    expected = T.StructType([*STAT_RECORD_SCHEMA.fields, T.StructField("plus_minus", T.LongType())])
    rows = _typed_records(records, _with_added(expected, found, ("run_id", "page")))
    declared = STAT_RECORD_SCHEMA.names
    return rows.select(*declared, "run_id", "page", *[c for c in rows.columns if c not in (*declared, "run_id", "page")])
