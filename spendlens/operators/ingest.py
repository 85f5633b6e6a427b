"""Ingest: select line items for a range and roll them up to daily costs.

A billing day is the Pacific calendar day of ``usage_start_time``; rows are
stored in UTC ingestion partitions (``partition_date``), so a Pacific day's
late rows land in later partitions. Both predicates are written: the
partition predicate prunes files, the billing-day one decides membership, and
a derived bound on ``usage_start_time`` lets row groups be skipped as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import as_date, billing_day
from spendlens.functions.money import cents, exact
from spendlens.sources.readers import null_safe_key

USAGE_KEY = ["project_id", "billing_account_id", "service_description", "usage_date"]
ROLLUP_KEY = USAGE_KEY + ["currency"]


def with_billing_day(items: DataFrame) -> DataFrame:
    """Adds ``usage_date``: the Pacific calendar day of ``usage_start_time``."""
    return items.withColumn("usage_date", billing_day("usage_start_time"))


def _billing_days(items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Line items with a project whose Pacific billing day is in ``[start, end]``.

    A Pacific day starts 7-8 h after the UTC midnight of the same date, so the
    UTC bounds used first contain every instant of the range; they only let
    the scan skip row groups.
    """
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=2), dt.time(), tzinfo=dt.timezone.utc)
    return (items
            .where((F.col("usage_start_time") >= F.lit(lo)) & (F.col("usage_start_time") < F.lit(hi)))
            .where(F.col("project_id").isNotNull())
            .transform(with_billing_day)
            .where(F.col("usage_date").between(F.lit(start), F.lit(end))))


def export_window(items: DataFrame, start, end, grace_days: int = 0) -> DataFrame:
    """Flattened line items an ingest of ``[start, end]`` reads.

    Keeps rows with a project, ingestion partition in
    ``[start, end + grace_days]`` and billing day in ``[start, end]``.
    ``grace_days=0`` is the scheduled ingest; 5 accepts late rows.
    Repeated rows are kept.
    """
    start, end = as_date(start), as_date(end)
    last_partition = end + dt.timedelta(days=grace_days)
    in_partitions = items.where(F.col("partition_date").between(F.lit(start), F.lit(last_partition)))
    return _billing_days(in_partitions, start, end)


def rollup_daily_usage(window: DataFrame) -> DataFrame:
    """Cost per project, account, service, billing day and currency.

    Summed as exact decimals and rounded half up to cents once; NULLs form
    their own groups. Partial aggregation runs before the shuffle, so a
    project holding a large share of the rows does not load one task.
    """
    return (window.groupBy(*ROLLUP_KEY)
            .agg(F.sum(exact("cost")).alias("cost"))
            .withColumn("cost", cents("cost"))
            .select(*ROLLUP_KEY, "cost"))


def late_arrival_gap(items: DataFrame, start, end, grace_days: int = 5) -> DataFrame:
    """Per billing day, the cost each ingestion cut-off captures.

    ``exact_cost`` uses partitions up to ``end``, ``grace_cost`` up to
    ``end + grace_days``, ``all_cost`` any partition; ``missed`` is what the
    grace allowance still leaves out. One pass, conditional sums.
    """
    start, end = as_date(start), as_date(end)
    grace_end = end + dt.timedelta(days=grace_days)
    rows = _billing_days(items, start, end)
    p = F.col("partition_date")
    c = exact("cost")
    zero = F.lit(0).cast("decimal(38,6)")
    out = rows.groupBy("usage_date").agg(
        F.sum(F.when(p.between(F.lit(start), F.lit(end)), c).otherwise(zero)).alias("exact_cost"),
        F.sum(F.when(p.between(F.lit(start), F.lit(grace_end)), c).otherwise(zero)).alias("grace_cost"),
        F.sum(c).alias("all_cost"),
    )
    return (out.select(
        "usage_date",
        cents("exact_cost").alias("exact_cost"),
        cents("grace_cost").alias("grace_cost"),
        cents("all_cost").alias("all_cost"))
        .withColumn("missed", (F.col("all_cost") - F.col("grace_cost")).cast("decimal(18,2)")))


def check_unique_batch(batch: DataFrame) -> int:
    """Fails when two batch rows share a merge key; returns the batch's row count.

    One aggregation over the keys gives both numbers; only when keys repeat
    are a few of them read back, as examples for the error message.
    """
    per_key = batch.groupBy(*USAGE_KEY).count()
    rows, repeated = per_key.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 1)).first()
    if repeated:
        dup = per_key.where(F.col("count") > 1).limit(5).collect()
        keys = ", ".join(str(tuple(r[c] for c in USAGE_KEY)) for r in dup)
        raise ValueError(f"batch has more than one row for {repeated} merge key(s), such as {keys}")
    return int(rows)


def merge_daily_usage(current: DataFrame, batch: DataFrame, updated_at) -> DataFrame:
    """Upsert a rolled-up batch into stored daily usage.

    Stored rows whose null-safe key (project, account, service, day) matches no
    batch row stay unchanged, repeated NULL-key copies included; every batch
    row is added with its cost and currency, replacing matching stored rows.
    New ids are a hash of the key, so merging the same batch twice equals
    merging it once. Lazy; ``check_unique_batch`` enforces unique batch keys.
    """
    keys = batch.select(*USAGE_KEY).distinct()
    kept = current.join(keys, null_safe_key(current, keys, USAGE_KEY), "left_anti")
    new = batch.select(
        F.abs(F.xxhash64(*USAGE_KEY)).alias("id"),
        *USAGE_KEY,
        F.col("cost").cast("decimal(18,2)").alias("cost"),
        "currency",
        F.lit(updated_at).cast("timestamp_ntz").alias("last_updated"),
    )
    kept = kept.select("id", *USAGE_KEY, F.col("cost").cast("decimal(18,2)").alias("cost"),
                       "currency", "last_updated")
    return kept.unionByName(new.select(kept.columns))


def rollup_drift(stored: DataFrame, fresh: DataFrame, start, end) -> DataFrame:
    """Stored daily-usage keys whose cost differs from a fresh rollup.

    Fresh costs are summed over currencies per key; stored rows in the range
    are summed exactly per key, counting every row. A full outer join on the
    null-safe key finds partial days, late data and duplicate NULL-key rows.
    """
    start, end = as_date(start), as_date(end)
    s = (stored.where(F.col("usage_date").between(F.lit(start), F.lit(end)))
         .groupBy(*USAGE_KEY)
         .agg(F.sum(F.col("cost").cast("decimal(18,2)")).alias("stored_cost"),
              F.count(F.lit(1)).alias("stored_rows")))
    f = fresh.groupBy(*USAGE_KEY).agg(F.sum("cost").alias("fresh_cost"))
    s = s.select([F.col(c).alias(f"s_{c}") for c in USAGE_KEY] + ["stored_cost", "stored_rows"])
    f = f.select([F.col(c).alias(f"f_{c}") for c in USAGE_KEY] + ["fresh_cost"])
    cond = None
    for c in USAGE_KEY:
        term = F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
        cond = term if cond is None else cond & term
    j = s.join(f, cond, "full_outer")
    both = F.col("s_usage_date").isNotNull() & F.col("f_usage_date").isNotNull()
    return (j.select(
        *[F.when(F.col("s_usage_date").isNotNull(), F.col(f"s_{c}")).otherwise(F.col(f"f_{c}")).alias(c)
          for c in USAGE_KEY],
        F.col("stored_cost").cast("decimal(18,2)").alias("stored_cost"),
        F.col("fresh_cost").cast("decimal(18,2)").alias("fresh_cost"),
        F.when(both, F.col("fresh_cost") - F.col("stored_cost")).cast("decimal(18,2)").alias("diff"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
        both.alias("_both"))
        .where(~F.col("_both") | ~F.col("stored_cost").eqNullSafe(F.col("fresh_cost")))
        .drop("_both"))


def last_syncs(sync_logs: DataFrame) -> DataFrame:
    """The last successful sync of each calendar day, as ``_day`` and ``_sync``: what the day's stored cost already holds."""
    first, last = F.col("target_start_date"), F.col("target_end_date")
    runs = sync_logs.where((F.col("status") == "success") & F.col("created_at").isNotNull() & (first <= last))
    return (runs.select("*", F.explode(F.sequence(first, last)).alias("_day")).groupBy("_day")
            .agg(F.max(F.struct("created_at", "id", "target_start_date", "target_end_date")).alias("_sync")))


def mark_seen(days: DataFrame, syncs: DataFrame, grace_days: int = 5) -> DataFrame:
    """Line items with a billing day, their day's last sync and ``seen``: whether that sync had read them.

    A sync has seen an item exported by its start and landed in a partition from the first day of its range to
    ``grace_days`` after the last. Without a sync of the day nothing was seen.
    """
    # One row a calendar day, so small enough for every task.
    joined = days.join(F.broadcast(syncs), F.col("usage_date") == F.col("_day"), "left")
    landed = F.col("partition_date").between(F.col("_sync.target_start_date"), F.date_add("_sync.target_end_date", grace_days))
    return joined.withColumn("seen", F.coalesce((F.col("export_time") <= F.col("_sync.created_at").cast("timestamp")) & landed, F.lit(False)))


def backfill_plan(items: DataFrame, sync_logs: DataFrame, grace_days: int = 5) -> DataFrame:
    """Billing days with line items that the last successful sync of the day had not seen, and what they cost."""
    days = items.where(F.col("project_id").isNotNull()).transform(with_billing_day)
    seen = F.col("seen")
    return (mark_seen(days, last_syncs(sync_logs), grace_days).groupBy("usage_date")
            .agg(F.max("_sync").alias("_sync"), F.count_if(~seen).alias("missing_rows"),
                 cents(F.sum(F.when(~seen, exact("cost")))).alias("missing_cost"), cents(F.sum(exact("cost"))).alias("total_cost"))
            .where(F.col("missing_rows") > 0)
            .select("usage_date", F.col("_sync.id").alias("sync_id"), F.col("_sync.created_at").alias("synced_at"),
                    "missing_rows", "missing_cost", "total_cost"))


def mark_outdated(stored: DataFrame) -> DataFrame:
    """Adds ``outdated``: whether another row with the same key was updated later (ties: has a higher id)."""
    newest = Window.partitionBy(*USAGE_KEY).orderBy(F.desc_nulls_last("last_updated"), F.desc("id"))
    return stored.withColumn("outdated", F.row_number().over(newest) > 1)
