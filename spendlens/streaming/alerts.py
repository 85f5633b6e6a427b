"""Streaming alert check: evaluate the entities that a micro-batch of daily usage touches.

Streaming state keeps each project's and each account's costs by day, service and counterpart. A micro-batch adds its
rows and hands on all costs of the entities that it touched; only these are tested, against every rule, as the batch
check would. What a micro-batch costs so depends on the entities it touches, not on the usage streamed before it.

The incident table is the suppression state. The check time of a batch is recorded before it runs and reused when the
batch is replayed, so a replay opens the same incidents, which the first attempt's incidents then suppress. Entities
without new usage are not tested, so a scheduled batch check is still needed when the date rolls over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendlens.functions.dates import as_timestamp
from spendlens.functions.money import cents_long, from_cents
from spendlens.functions.rules import is_billing_rule
from spendlens.operators.alerts import plan_rule_scan
from spendlens.operators.rules import rule_windows
from spendlens.plans.alert_check import evaluate_and_render, publish_alerts
from spendlens.session import materialize
from spendlens.sources import schemas, sinks

BATCH_CLOCK = schemas.T.StructType([
    schemas.T.StructField("batch_id", schemas.T.LongType()),
    schemas.T.StructField("as_of", schemas.T.TimestampNTZType()),
])
# What is kept of an entity: one cost per counterpart (an account of a project, or the other way), service and day.
COST_KEY = ["counterpart", "service_description", "usage_date"]
USAGE_COLUMNS = ["project_id", "billing_account_id", "service_description", "usage_date", "cost"]


def entity_costs(usage: DataFrame, since: dt.date) -> DataFrame:
    """A stream of daily usage as the whole costs, from ``since`` on, of each entity that a micro-batch touches."""
    project = F.struct(F.lit("project").alias("dimension"), F.col("project_id").alias("entity_id"), F.col("billing_account_id").alias("counterpart"))
    account = F.struct(F.lit("billing").alias("dimension"), F.col("billing_account_id").alias("entity_id"), F.col("project_id").alias("counterpart"))
    keyed = (usage.where(F.col("usage_date") >= F.lit(since))
             .select(F.explode(F.array(project, account)).alias("of"), "service_description", "usage_date", cents_long("cost").alias("cents"))
             .select("of.*", "service_description", "usage_date", "cents").where(F.col("entity_id") != ""))

    def update(key: tuple, new: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        rows = pd.concat([*kept, *(batch[[*COST_KEY, "cents"]] for batch in new)])
        costs = rows[rows["usage_date"] >= since].groupby(COST_KEY, dropna=False, as_index=False)["cents"].sum()
        costs = costs.astype({"counterpart": object, "service_description": object}).where(costs.notna(), None)
        table, sink = pa.Table.from_pandas(costs, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
        yield costs.assign(dimension=key[0], entity_id=key[1])

    result = "counterpart string, service_description string, usage_date date, cents long, dimension string, entity_id string"
    return keyed.groupBy("dimension", "entity_id").applyInPandasWithState(update, result, "costs binary", "update", GroupStateTimeout.NoTimeout)


def check_entities(touched: DataFrame, base_usage: DataFrame | None, rules: DataFrame, incidents: DataFrame, accounts: DataFrame,
                   projects: DataFrame, as_of) -> DataFrame:
    """The rendered alerts of the touched entities: project rules see projects' costs, account rules accounts' costs."""
    found = None
    for dimension, entity, counterpart in (("project", "project_id", "billing_account_id"), ("billing", "billing_account_id", "project_id")):
        own = touched.where(F.col("dimension") == dimension).withColumnsRenamed({"entity_id": entity, "counterpart": counterpart})
        usage = own.withColumn("cost", from_cents("cents").cast("double")).select(USAGE_COLUMNS)
        if base_usage is not None:
            usage = usage.unionByName(base_usage.join(own.select(entity).distinct(), entity, "left_semi").select(USAGE_COLUMNS))
        own_rules = rules.where(is_billing_rule("dimension") == F.lit(dimension == "billing"))
        alerts = evaluate_and_render(usage, own_rules, incidents, accounts, projects, as_of)[1]
        found = alerts if found is None else found.unionByName(alerts)
    return found


def stream_alert_check(spark: SparkSession, usage_source: str, store: str, rules: DataFrame,
                       incidents: DataFrame, accounts: DataFrame, projects: DataFrame,
                       clock: Callable[[], object], base_usage: DataFrame | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the check over a stream of daily-usage files.

    ``store`` holds the appended incidents, outbox, batch clock and the stream checkpoint. ``incidents`` is the stored
    table the appended ones extend; ``base_usage`` is usage already stored before the stream.
    """
    inc_path, outbox_path, clock_path = f"{store}/incidents", f"{store}/outbox", f"{store}/batch_clock"

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = sinks.read_if_present(spark, clock_path, BATCH_CLOCK).where(F.col("batch_id") == batch_id).collect()
        if seen:
            as_of = seen[0]["as_of"]
        else:
            as_of = as_timestamp(clock())
            spark.createDataFrame([(int(batch_id), as_of)], BATCH_CLOCK).write.mode("append").parquet(clock_path)
        touched = materialize(batch)
        if not touched.isEmpty():
            current = incidents.unionByName(sinks.read_if_present(spark, inc_path, schemas.ALERT_INCIDENTS))
            publish_alerts(check_entities(touched, base_usage, rules, current, accounts, projects, as_of), current, as_of, inc_path, outbox_path)

    # Days before all rules' windows are never read again.
    since = plan_rule_scan(rule_windows(rules, clock())).first_day or as_timestamp(clock()).date()
    reader = spark.readStream.schema(schemas.DAILY_USAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    costs = entity_costs(reader.parquet(usage_source), since)
    writer = costs.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", f"{store}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
