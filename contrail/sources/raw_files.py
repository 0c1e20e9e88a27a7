"""Readers for the raw landing formats: on-time flight CSV files and the airport file.

Both return every field as text; typing happens in the load jobs, which must see the
text as written to report what was wrong with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import scratch_dir

# Fields of an on-time CSV file the load reads, bound by header name. Files may hold
# them in any order, hold others besides, or lack some; a missing one reads as NULL.
FLIGHT_CSV_FIELDS = [
    "FlightDate",
    "Reporting_Airline",
    "DOT_ID_Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "OriginCityName",
    "OriginState",
    "Dest",
    "DestCityName",
    "DestState",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "DepDelayMinutes",
    "DepDel15",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "ArrDelayMinutes",
    "ArrDel15",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Fields of the headerless airport file, in file order.
AIRPORT_FILE_FIELDS = [
    "id",
    "airport_name",
    "city",
    "country",
    "airport_code",
    "icao",
    "latitude",
    "longitude",
    "altitude",
    "tz_offset",
    "dst",
    "timezone",
    "type",
    "source",
]


def _positional_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def scan_flight_csv(spark: SparkSession, directory: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows of every ``*.csv`` file in ``directory`` (a folder, or a list of folders or
    files) whose name lacks ``airport``.

    Returns ``file_name`` (base name), ``row_number`` (0-based data line in its file)
    and the ``FLIGHT_CSV_FIELDS`` (or only those in ``columns``) as text, bound by each
    file's own header. Files may have any number of fields.

    The files are read headerless and split as usual, in two passes:

    1. plain text, reduced to one row per split: its line count and, for a file's first
       split, the header. This small table is stored in the shared checkpoint folder;
    2. the lines as CSV, each placed in its file by its offset within its split plus the
       line counts of the file's earlier splits, and each field taken from the position the
       file's header gives it.

    Lines of a split get consecutive ids, which is what makes the offsets exact. Only
    the small table is joined back, so no task ever holds a whole file.
    """
    wanted = columns or FLIGHT_CSV_FIELDS
    layout = _file_layout(spark, directory)
    # The widest header says how many positions a line can have.
    width = layout.agg(F.max(F.size("_header"))).first()[0] or 1
    reader = (
        spark.read.schema(_positional_schema(width))
        .option("maxColumns", width + 1)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.csv")
    )
    values = [F.col(f"_c{i}") for i in range(width)]
    lines = reader.csv(directory).select(
        F.array(*values).alias("_v"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    places = [F.array_position("_header", name).cast("int").alias(f"_p{i}") for i, name in enumerate(wanted)]
    positioned = lines.join(layout.select("_path", "_block", "_first_line", "_offset", *places), ["_path", "_block"])
    positioned = positioned.withColumn("_pos", F.col("_offset") + F.col("_line") - F.col("_first_line"))
    fields = [
        F.when(F.col(f"_p{i}") > 0, F.element_at("_v", F.col(f"_p{i}"))).alias(name)
        for i, name in enumerate(wanted)
    ]
    return positioned.where(F.col("_pos") > 0).select(
        F.col("_file").alias("file_name"),
        (F.col("_pos") - 1).cast("int").alias("row_number"),
        *fields,
    )


def _file_layout(spark: SparkSession, directory: str | list[str]) -> DataFrame:
    """Per split of each flight file: the id of its first line, how many lines come before it in
    the file, and the field names of the file's header.

    The text is split as the CSV reader splits it, and that reader skips blank lines too, so
    a line has the same id in both.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text(directory)
    lines = lines.where(F.col("value").rlike("[^\\x00-\\x20]")).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    splits = lines.where(~F.lower("_file").contains("airport")).groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_line").alias("_first_line"),
        F.min_by(F.when(F.col("_block") == 0, F.col("value")), "_line").alias("_head"),
    )
    order = Window.partitionBy("_path").orderBy("_block")
    names = F.split(F.regexp_replace(F.first("_head").over(order), "[\"\\s\\uFEFF]", ""), ",")
    layout = splits.select(
        "_path",
        "_block",
        "_first_line",
        F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        names.alias("_header"),
    )
    path = scratch_dir(spark, "file-layout")
    layout.write.parquet(path)
    return spark.read.schema(layout.schema).parquet(path)


def scan_airports_dat(spark: SparkSession, path: str) -> DataFrame:
    """The headerless, quoted, 14-field airport file as text; ``\\N`` and quoted empty
    fields read as NULL."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in AIRPORT_FILE_FIELDS])
    raw = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\\N")
        .csv(path)
    )
    return raw.select(*[F.when(~F.col(n).isin("\\N", ""), F.col(n)).alias(n) for n in AIRPORT_FILE_FIELDS])
