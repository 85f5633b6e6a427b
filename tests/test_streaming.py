"""The streaming rollup equals the batch rollup, in any micro-batching, across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from spendlens.functions.money import cents, exact
from spendlens.operators.ingest import ROLLUP_KEY
from spendlens.jobs import streams
from spendlens.session import work_dir
from spendlens.sources import schemas
from spendlens.sources.readers import flatten_billing_export
from spendlens.streaming import usage as live
from spendlens.streaming.usage import counted_items, read_rollup, stream_daily_usage


def line_items(spark):
    base = dt.datetime(2024, 3, 9, 6, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(60):
        start = base + dt.timedelta(hours=5 * i)
        late = dt.timedelta(days=6) if i % 13 == 0 else dt.timedelta(days=2) if i % 7 == 0 else dt.timedelta(hours=2)
        project = None if i % 17 == 0 else (f"p{i % 4}", None)
        rows.append(("A1" if i % 5 else "A2", (None, "svc" if i % 3 else None), (None, None), start,
                     start + dt.timedelta(hours=1), project, start + dt.timedelta(hours=1) + late,
                     round(0.333333 * (i % 9) - 0.5, 6), "USD" if i % 11 else "EUR", (1.0, "h"),
                     (start + late).date()))
    rows.append(rows[3])  # an exact re-delivery counts twice
    return spark.createDataFrame(rows, schemas.BILLING_EXPORT)


def batch_rollup(raw):
    items = counted_items(flatten_billing_export(raw), 5)
    return items.groupBy(*ROLLUP_KEY).agg(cents(F.sum(exact("cost"))).alias("cost"))


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*ROLLUP_KEY, "cost").collect())


def test_stream_equals_batch_with_restart(spark):
    raw = line_items(spark)
    root = work_dir(spark, "test-stream")
    src = f"{root}/source"
    pieces = raw.orderBy("export_time").collect()
    n = len(pieces)
    chunks = [pieces[: n // 3], pieces[n // 3: 2 * n // 3], pieces[2 * n // 3:]]

    def land(k):
        spark.createDataFrame(chunks[k], schemas.BILLING_EXPORT).coalesce(1).write.parquet(f"{src}/part{k}")

    def run():
        q = stream_daily_usage(spark, f"{src}/part*", f"{root}/store", max_files_per_trigger=1)
        q.awaitTermination()

    land(0)
    land(1)
    run()  # two micro-batches, one file each
    first = rows_of(read_rollup(spark, f"{root}/store"))
    assert first == rows_of(batch_rollup(spark.createDataFrame(chunks[0] + chunks[1], schemas.BILLING_EXPORT)))
    land(2)
    run()  # restart from the checkpoint: only the new file is read, late rows revise their days
    assert rows_of(read_rollup(spark, f"{root}/store")) == rows_of(batch_rollup(raw))
    run()  # nothing new: nothing changes
    assert rows_of(read_rollup(spark, f"{root}/store")) == rows_of(batch_rollup(raw))
    assert raw.where(F.col("export_time") > F.col("usage_end_time") + F.expr("INTERVAL 5 DAYS")).count() > 0


def test_streamed_table_may_be_a_folder_of_files(spark):
    raw, data = line_items(spark), work_dir(spark, "test-folder-table")
    raw.repartition(3).write.parquet(f"{data}/billing_export.parquet")
    spark.createDataFrame([], schemas.DAILY_USAGE).write.parquet(f"{data}/daily_usage.parquet")
    spark.createDataFrame([], schemas.SYNC_LOGS).write.parquet(f"{data}/sync_logs.parquet")
    assert rows_of(streams.stream_daily_usage(spark, data)) == rows_of(batch_rollup(raw))


DAY = dt.date(2024, 3, 10)
SYNCED = dt.datetime(2024, 3, 11, 12)


def item(cost, exported, currency="USD"):
    """A line item of project p1 on the day, used at noon Pacific time."""
    start = dt.datetime(2024, 3, 10, 20, tzinfo=dt.timezone.utc)
    exported = exported.replace(tzinfo=dt.timezone.utc)
    return ("A1", (None, "svc"), (None, None), start, start + dt.timedelta(hours=1), ("p1", None), exported, cost, currency, (1.0, "h"), exported.date())


def filled_store(spark, name):
    """A store over one stored cost of 100.00 that a sync wrote at noon of the next day."""
    store = work_dir(spark, name)
    history = spark.createDataFrame([(1, "p1", "A1", "svc", DAY, 100.0, "USD", SYNCED), (2, "p2", None, None, DAY, 7.0, "USD", None)], schemas.DAILY_USAGE)
    syncs = spark.createDataFrame([(1, "auto", DAY - dt.timedelta(days=2), DAY + dt.timedelta(days=1), "success", 1, None, SYNCED, SYNCED)], schemas.SYNC_LOGS)
    live.prepare_store(spark, store, history, syncs)
    return store


def live_costs(spark, store):
    return {(r.project_id, r.currency): (str(r.stored_cost), str(r.cost)) for r in live.read_live(spark, store).collect()}


def merge(spark, store, batch_id, *items):
    live.merge_micro_batch(spark, flatten_billing_export(spark.createDataFrame(list(items), schemas.BILLING_EXPORT)), batch_id, store)


def test_late_items_add_to_the_stored_cost(spark):
    store = filled_store(spark, "test-live")
    seen, late = SYNCED - dt.timedelta(hours=3), SYNCED + dt.timedelta(hours=3)
    merge(spark, store, 0, item(60.0, seen), item(40.0, seen))
    assert live_costs(spark, store) == {("p1", "USD"): ("100.00", "100.00"), ("p2", "USD"): ("7.00", "7.00")}
    merge(spark, store, 1, item(1.5, late))
    merge(spark, store, 1, item(1.5, late))  # the same micro-batch again, after a stop
    assert live_costs(spark, store)["p1", "USD"] == ("100.00", "101.50")
    merge(spark, store, 2, item(2.0, late, "EUR"), item(0.25, SYNCED + dt.timedelta(days=40)))
    assert live_costs(spark, store) == {("p1", "USD"): ("100.00", "101.75"), ("p1", "EUR"): ("0.00", "2.00"), ("p2", "USD"): ("7.00", "7.00")}
    assert live.live_usage(spark, store).select("id").distinct().count() == 3
    # The rollup holds what was streamed in time, seen before or not.
    assert {(r.currency, str(r.cost)) for r in read_rollup(spark, store).collect()} == {("USD", "101.50"), ("EUR", "2.00")}


def test_what_a_batch_reads_does_not_grow(spark):
    store = filled_store(spark, "test-many-batches")
    late, sizes = SYNCED + dt.timedelta(hours=3), []
    for batch in range(12):
        merge(spark, store, batch, item(1.0, late))
        sums = spark.read.schema(live.SUMS_SCHEMA).parquet(f"{store}/sums")
        sizes.append((sums.count(), len(sums.inputFiles())))
    assert live_costs(spark, store)["p1", "USD"] == ("100.00", "112.00")
    assert set(sizes[1:]) == {(2, 2)}
