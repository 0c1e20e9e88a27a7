"""Loading flight files as they land, with Structured Streaming.

The stream's file source tracks which landed files have been seen, in its
checkpoint. Each micro-batch runs the batch flight load on the files it brings, into
a warehouse layer of its own. The layer only counts once the batch commits it:

* a micro-batch writes its layer under a fresh attempt folder, then records
  ``(batch_id, layer)`` in a small commit table;
* legs and rejects go to one shared append-only folder; a retried batch skips the
  rows an interrupted attempt appended, by their source file and row;
* every layer holds a full copy of the small rewritable tables (dimensions,
  calendar, ledger), so a batch reads the base, the shared facts and only the
  newest committed layer, however many batches came before;
* a carrier can become known only by a later file; the rows that earlier batches rejected
  for it are then judged again, so the tables are those of one load over all files;
* a batch whose id is already committed is skipped, so Spark replaying the last
  batch after a restart repeats nothing, and a layer left by a crash before its
  commit is never read.

No watermark is set: files of any age are loaded, since late rows must be kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans import load as ld
from contrail.plans.readmit import of_new_carriers, readmit
from contrail.sources.raw_files import scan_flight_csv
from contrail.sources.warehouse import Warehouse

COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("layer", T.StringType())]
)


class LayerLog:
    """The commit table of a streaming load: which layer each committed batch wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        return Warehouse(self.spark, self.root).location(self.table)

    def newest(self) -> tuple[int, str] | None:
        """The newest committed (batch_id, layer). Batches commit in order."""
        commits = self._commits()
        if commits is None:
            return None
        last = commits.agg(F.max(F.struct("batch_id", "layer")).alias("last")).first()["last"]
        return last and (last["batch_id"], last["layer"])

    def is_committed(self, batch_id: int) -> bool:
        newest = self.newest()
        return newest is not None and newest[0] >= batch_id

    def staged_rows(self) -> DataFrame | None:
        """The flagged rows of all committed batches, or None before the first."""
        commits = self._commits()
        # One row per batch: a bounded list.
        layers = [] if commits is None else [r["layer"] for r in commits.where("batch_id >= 0").collect()]
        return self.spark.read.parquet(*[f"{layer.removesuffix(LATE)}/{STAGED}" for layer in layers]) if layers else None

    def commit(self, batch_id: int, layer: str) -> None:
        row = self.spark.createDataFrame([(batch_id, layer)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.table)

    def new_layer(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}-{uuid.uuid4().hex[:8]}"

    @property
    def facts(self) -> str:
        return f"{self.root}/facts"

    def warehouse(self, base: Warehouse) -> Warehouse:
        """The base, the shared facts and the newest committed layer."""
        w = base.with_fact_root(self.facts)
        newest = self.newest()
        return w.on_top(newest[1]) if newest else w

    def results(self) -> DataFrame:
        """Load counts of each file over all committed batches, as the newest layer has them."""
        newest = self.newest()
        if newest is None or newest[0] < 0:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return Warehouse(self.spark, newest[1]).read("load_results")


# Where a layer keeps its flagged rows, and what it adds for rows that were judged again.
STAGED, LATE = "_staged", "/late"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)


# Rewritable tables every layer carries forward, so the newest layer is complete.
CARRIED_TABLES = ["airport_dim", "carrier_dim", "date_dim", "load_runs", "withdrawn_legs", "withdrawn_rejects"]


def carry_forward(w: Warehouse) -> None:
    """Copy into ``w``'s newest layer every carried table it did not write itself."""
    for name in CARRIED_TABLES:
        if not w._exists(w.path(name, w.root)) and w.has(name):
            w.write(name, w.read(name))


def prepare_stream_base(
    base: Warehouse, log: LayerLog, airport_rows: DataFrame, run_ts: Column
) -> None:
    """Load the airport file once, as the stream's first committed layer (batch -1)."""
    if log.is_committed(-1):
        return
    layer = log.new_layer(-1)
    w = log.warehouse(base).on_top(layer)
    ld.run_airport_load(w, airport_rows, run_ts)
    carry_forward(w)
    log.commit(-1, layer)


def _batch_size(files: int | None) -> dict[str, int]:
    return {} if files is None else {"maxFilesPerTrigger": files}


def stream_load_flights(
    spark: SparkSession,
    landing: str,
    raw_schema: T.StructType,
    base: Warehouse,
    output_root: str,
    checkpoint: str,
    airport_rows: DataFrame,
    carrier_names: DataFrame,
    run_ts: Column | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Load every file landed under ``landing`` (Parquet raw rows with ``file_name`` and
    ``row_number``), each once, and return the per-file counts of all committed batches.

    Runs until the landed files are processed (``availableNow``); calling it again
    after more files land, or after a crash, continues where it stopped.

    A micro-batch takes ``files_per_batch`` files, or all that have landed if it is None. A batch
    has a fixed cost that outweighs a file of some thousand rows, so a backlog of many files
    loads much faster in large batches.
    """
    stream = (
        spark.readStream.schema(raw_schema)
        .options(**_batch_size(files_per_batch))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    return _run(spark, stream, lambda rows: rows, base, output_root, checkpoint, airport_rows, carrier_names, run_ts)


def stream_load_flight_csv(
    spark: SparkSession,
    landing: str,
    base: Warehouse,
    output_root: str,
    checkpoint: str,
    airport_rows: DataFrame,
    carrier_names: DataFrame,
    run_ts: Column | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Load every headed on-time ``*.csv`` file landed under ``landing``, each once.

    The stream only lists new files (their content is not read by it); each
    micro-batch reads its files with ``scan_flight_csv``, which binds fields by each
    file's header and numbers rows in file order, so files may differ in column order.
    ``files_per_batch`` is as in ``stream_load_flights``.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .options(**_batch_size(files_per_batch))
        .load(landing)
        .select("path")
    )

    def rows_of(files: DataFrame) -> DataFrame:
        # One row per landed file of this micro-batch: a bounded list.
        paths = sorted(r.path for r in files.collect())
        return scan_flight_csv(spark, paths)

    return _run(spark, listing, rows_of, base, output_root, checkpoint, airport_rows, carrier_names, run_ts)


BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _readmit_late_rows(
    log: LayerLog, before: Warehouse, w: Warehouse, files: DataFrame, run_ts: Column
) -> tuple[Warehouse, DataFrame]:
    """Readmit rows of earlier batches whose carrier only this batch has made known.

    Returns the warehouse and the counts per file after that. Without a new carrier, which is
    the rule, earlier batches are not read.
    """
    known = before.read("carrier_dim").select("carrier_code")
    # Airlines that are new in one batch: a handful.
    carriers = [r[0] for r in w.read("carrier_dim").join(known, "carrier_code", "left_anti").select("carrier_code").collect()]
    staged = log.staged_rows() if carriers else None
    if staged is None:
        return w, files
    late = of_new_carriers(staged, carriers)
    if late.isEmpty():
        return w, files
    w = w.on_top(f"{w.root}{LATE}")
    moved = readmit(w, late, run_ts, f"{w.root}/_readmitted", replace_later=True).where("outcome != 'rejected'")
    moved = moved.groupBy("file_name").agg(F.count("*").alias("_moved"))
    legs = w.read("flight_legs").groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("_legs"))
    n = F.coalesce("_moved", F.lit(0))
    counted = files.join(moved, "file_name", "left").join(legs, "file_name", "left").select(
        "file_name",
        "rows_processed",
        (F.col("rows_rejected") - n).alias("rows_rejected"),
        (F.col("rows_loaded") + n).alias("rows_loaded"),
        F.coalesce("_legs", F.lit(0)).alias("rows_inserted"),
    )
    return w, counted


def _run(spark, stream, rows_of, base, output_root, checkpoint, airport_rows, carrier_names, run_ts) -> DataFrame:
    run_ts = run_ts if run_ts is not None else ld.run_timestamp()
    log = LayerLog(spark, output_root)
    prepare_stream_base(base, log, airport_rows, run_ts)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        rows = rows_of(batch)
        layer = log.new_layer(batch_id)
        before, earlier = log.warehouse(base), log.results()
        w = before.on_top(layer)
        ld.run_carrier_build(w, rows, carrier_names, run_ts)
        # A file may land in parts, so only the ledger before the stream tells which are done.
        result = ld.run_flight_load(
            w, rows, run_ts, f"{layer}/{STAGED}", done=base.read("load_runs"), earlier=earlier
        )
        files = result.files.unionByName(earlier.join(result.files.select("file_name"), "file_name", "left_anti"))
        w, files = _readmit_late_rows(log, before, w, files, run_ts)
        w.write("load_results", files.select(*RESULT_SCHEMA.names))
        carry_forward(w)
        log.commit(batch_id, w.root)

    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.results()


def committed_warehouse(spark: SparkSession, base: Warehouse, output_root: str) -> Warehouse:
    """The warehouse as the committed batches of a streaming load left it."""
    return LayerLog(spark, output_root).warehouse(base)
