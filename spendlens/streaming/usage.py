"""Live daily costs: a stream of billing line items on top of the history that earlier syncs stored.

A store keeps two tables, both by billing day:

- ``rollup``: the cost of all streamed line items but those exported too late. That is decided per row, so the result
  never depends on how rows fall into micro-batches.
- ``daily_usage``: the stored history plus the streamed line items that it doesn't hold yet. For each day, the last
  successful sync tells which ones it has read, so streaming the whole export over a filled store counts nothing twice.

Exact running sums of every day lie beside them, in two versions. A micro-batch reads the newer version of the days it
touches, adds its own sums and replaces the older one. So what a batch reads grows with the days it touches, not with
the batches before it; and a batch that was stopped finds the version it started from when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.money import cents, exact
from spendlens.operators.ingest import ROLLUP_KEY, last_syncs, mark_seen, with_billing_day
from spendlens.session import materialize
from spendlens.sources import schemas, sinks
from spendlens.sources.readers import flatten_billing_export

SUMS = ["counted_cost", "counted_items", "added_cost", "added_items"]
_KEY = [T.StructField(c, T.StringType()) for c in ROLLUP_KEY if c != "usage_date"]
_DAY = T.StructField("usage_date", T.DateType())


def _fields(kind: T.DataType, *names: str) -> list[T.StructField]:
    return [T.StructField(name, kind) for name in names]


ROLLUP_SCHEMA = T.StructType([*_KEY, *_fields(schemas.MONEY, "cost"), _DAY])
LIVE_SCHEMA = T.StructType([*_KEY, *_fields(schemas.MONEY, "stored_cost", "cost"), _DAY])
SUMS_SCHEMA = T.StructType([*_KEY, *_fields(schemas.EXACT, "counted_cost", "added_cost"), *_fields(T.LongType(), "counted_items", "added_items", "batch"),
                            _DAY, *_fields(T.IntegerType(), "version")])
SYNCS_SCHEMA = T.StructType([*_fields(T.DateType(), "_day"), T.StructField("_sync", T.StructType([
    *_fields(T.TimestampNTZType(), "created_at"), *_fields(T.IntegerType(), "id"), *_fields(T.DateType(), "target_start_date", "target_end_date")]))])


def on_time(lateness_days: int) -> F.Column:
    """Whether a line item was exported within the allowance after its usage ended."""
    return F.col("export_time") <= F.timestamp_add("DAY", F.lit(lateness_days), F.col("usage_end_time"))


def counted_items(items: DataFrame, lateness_days: int = 5) -> DataFrame:
    """Line items with a project that arrived within the allowance, with their billing day."""
    return items.where(F.col("project_id").isNotNull() & on_time(lateness_days)).transform(with_billing_day)


def prepare_store(spark: SparkSession, store: str, history: DataFrame | None, sync_logs: DataFrame | None) -> None:
    """Copies the history and what each day's last sync has read into a new store; a store that is ready stays as it is.

    Both are a snapshot: after another batch sync, start a new store.
    """
    if not sinks.read_if_present(spark, f"{store}/syncs", SYNCS_SCHEMA).isEmpty():
        return
    history = history if history is not None else spark.createDataFrame([], schemas.DAILY_USAGE)
    sync_logs = sync_logs if sync_logs is not None else spark.createDataFrame([], schemas.SYNC_LOGS)
    stored = history.groupBy(*ROLLUP_KEY).agg(F.sum(cents("cost")).cast(schemas.MONEY).alias("stored_cost"))
    sinks.overwrite_partitions(stored.withColumn("cost", F.col("stored_cost")), f"{store}/history", "usage_date")
    sinks.overwrite_partitions(read_live(spark, store, "history"), f"{store}/daily_usage", "usage_date")
    # Written last, with a row of its own, so that a store counts as ready only when it is whole.
    ready = spark.createDataFrame([(None, None)], SYNCS_SCHEMA)
    last_syncs(sync_logs).unionByName(ready).coalesce(1).write.mode("overwrite").parquet(f"{store}/syncs")


def running_sums(spark: SparkSession, store: str, days: list, before: int) -> tuple[DataFrame, DataFrame]:
    """The newest sums of some days from before a micro-batch, and each of these days' older version, to be replaced."""
    kept = sinks.read_if_present(spark, f"{store}/sums", SUMS_SCHEMA).where(F.col("usage_date").isin(days) & (F.col("batch") < before))
    newest = kept.groupBy("usage_date").agg(F.max("batch").alias("batch"), F.max_by("version", "batch").alias("version"))
    sums = kept.join(F.broadcast(newest), ["usage_date", "batch", "version"], "left_semi")
    return sums, newest.select("usage_date", (1 - F.col("version")).alias("version"))


def merge_micro_batch(spark: SparkSession, items: DataFrame, batch_id: int, store: str, lateness_days: int = 5, grace_days: int = 5) -> None:
    """Adds one micro-batch of flattened line items to the days it touches. Running it again changes nothing."""
    syncs = spark.read.schema(SYNCS_SCHEMA).parquet(f"{store}/syncs").where(F.col("_day").isNotNull())
    marked = mark_seen(items.where(F.col("project_id").isNotNull()).transform(with_billing_day), syncs, grace_days)
    counted, added = F.coalesce(on_time(lateness_days), F.lit(False)), ~F.col("seen")
    nothing = F.lit(0).cast(schemas.EXACT)
    new = materialize(marked.where(counted | added).groupBy(*ROLLUP_KEY).agg(
        F.sum(F.when(counted, exact("cost")).otherwise(nothing)).alias("counted_cost"), F.count_if(counted).alias("counted_items"),
        F.sum(F.when(added, exact("cost")).otherwise(nothing)).alias("added_cost"), F.count_if(added).alias("added_items")))
    days = [r[0] for r in new.select("usage_date").distinct().collect()]
    if not days:
        return
    before, versions = running_sums(spark, store, days, batch_id)
    sums = before.select(*ROLLUP_KEY, *SUMS).unionByName(new).groupBy(*ROLLUP_KEY).agg(*(F.sum(c).alias(c) for c in SUMS))
    sums = materialize(sums.join(F.broadcast(versions), "usage_date", "left").withColumn("version", F.coalesce("version", F.lit(0)))
                       .withColumn("batch", F.lit(batch_id).cast("long")))
    (sums.select(SUMS_SCHEMA.fieldNames()).hint("rebalance", "usage_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date", "version").parquet(f"{store}/sums"))
    rollup = sums.where(F.col("counted_items") > 0).select(*ROLLUP_KEY, cents("counted_cost").alias("cost"))
    sinks.overwrite_partitions(rollup, f"{store}/rollup", "usage_date")
    stored = read_live(spark, store, "history").where(F.col("usage_date").isin(days)).withColumn("added", F.lit(None).cast(schemas.MONEY))
    more = sums.where(F.col("added_items") > 0).select(*ROLLUP_KEY, F.lit(None).cast(schemas.MONEY).alias("stored_cost"), cents("added_cost").alias("added"))
    stored_cost, added_cost = (F.coalesce(F.sum(c), F.lit(0)).cast(schemas.MONEY) for c in ("stored_cost", "added"))
    live = stored.select(more.columns).unionByName(more).groupBy(*ROLLUP_KEY).agg(stored_cost.alias("stored_cost"), (stored_cost + added_cost).cast(schemas.MONEY).alias("cost"))
    sinks.overwrite_partitions(live, f"{store}/daily_usage", "usage_date")


def stream_daily_usage(spark: SparkSession, source_dir: str, store: str, history: DataFrame | None = None, sync_logs: DataFrame | None = None,
                       lateness_days: int = 5, grace_days: int = 5, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the stream from a folder of billing-export files.

    ``source_dir`` may be a pattern, such as one that fits a table whether it is one file or a folder of part files. The
    source schema is declared. ``history`` is the stored daily usage and ``sync_logs`` the syncs that wrote it; both are
    read only when the store is new. Progress lies under ``store`` too, so restarting with the same one resumes without
    double counting. With ``available_now`` the query processes what is there and stops.
    """
    prepare_store(spark, store, history, sync_logs)
    reader = spark.readStream.schema(schemas.BILLING_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_micro_batch(spark, batch, batch_id, store, lateness_days, grace_days)

    writer = flatten_billing_export(reader.parquet(source_dir)).writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The cost of all line items that were streamed in time, in its published column order."""
    return sinks.read_if_present(spark, f"{store}/rollup", ROLLUP_SCHEMA).select(*ROLLUP_KEY, "cost")


def read_live(spark: SparkSession, store: str, table: str = "daily_usage") -> DataFrame:
    """The live daily costs: what was stored, and that plus the streamed line items that the last sync hadn't seen."""
    return sinks.read_if_present(spark, f"{store}/{table}", LIVE_SCHEMA).select(*ROLLUP_KEY, "stored_cost", "cost")


def live_usage(spark: SparkSession, store: str) -> DataFrame:
    """The live costs as a daily-usage table, for reports and alert checks. Ids hash the key, the currency included."""
    live = read_live(spark, store).withColumns({"id": F.abs(F.xxhash64(*ROLLUP_KEY)), "cost": F.col("cost").cast("double"),
                                                "last_updated": F.lit(None).cast("timestamp_ntz")})
    return live.select(schemas.DAILY_USAGE.fieldNames())
