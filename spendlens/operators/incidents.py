"""Incidents: open, handle, delete and list.

The incident table is also the alert check's suppression state. Changes are
bulk transforms: each takes the table and a change set and returns the next
table, so they run as joins over whole tables rather than per-row updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_timestamp, day_text
from spendlens.functions.money import money_text

INCIDENT_COLUMNS = ["id", "alert_config_id", "project_id", "billing_account_id", "cost", "threshold",
                    "usage_date", "status", "created_at", "handled_at", "handler_id", "handle_notes"]


def incident_id(*cols) -> F.Column:
    """A stable positive bigint id from the given columns."""
    return F.abs(F.xxhash64(*cols)).cast("bigint")


def open_incidents(alerts: DataFrame, as_of) -> DataFrame:
    """One pending incident per alert, created at ``as_of``.

    Project alerts keep the project and their attributed account; account
    alerts keep the account and no project. ``threshold`` holds the ratio for
    growth rules. The id hashes rule, entity and check time, so a replayed
    check produces the same ids.
    """
    ts = F.lit(as_timestamp(as_of)).cast("timestamp_ntz")
    billing = F.col("dimension") == "billing"
    return alerts.select(
        incident_id(F.col("alert_config_id"), F.col("entity_id"), ts).alias("id"),
        F.col("alert_config_id").cast("int").alias("alert_config_id"),
        F.when(~billing, F.col("entity_id")).alias("project_id"),
        F.when(billing, F.col("entity_id")).otherwise(F.col("billing_account_id")).alias("billing_account_id"),
        F.col("cost").cast("decimal(18,2)").alias("cost"),
        F.when(F.col("is_relative"), F.col("threshold_percentage"))
         .otherwise(F.col("threshold")).cast("double").alias("threshold"),
        day_text("usage_date").alias("usage_date"),
        F.lit("pending").alias("status"),
        ts.alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("handled_at"),
        F.lit(None).cast("int").alias("handler_id"),
        F.lit(None).cast("string").alias("handle_notes"),
    )


def append_incidents(incidents: DataFrame, new: DataFrame) -> DataFrame:
    """The next incident table: every existing row plus new ids not yet present."""
    new = new.select(INCIDENT_COLUMNS).withColumn("cost", F.col("cost").cast("double"))
    fresh = new.join(incidents.select("id"), "id", "left_anti")
    return incidents.select(INCIDENT_COLUMNS).unionByName(fresh)


def handle_incidents(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    """Marks incidents handled.

    ``actions`` has ``id``, ``handler_id``, ``handle_notes`` and ``handled_at``.
    Acted-on incidents become ``handled`` with those values, pending or already
    handled (handling again restarts the suppression clock). Unknown ids change
    nothing; of several actions on one id the latest wins.
    """
    latest = (actions.groupBy("id")
              .agg(F.max_by(F.struct("handler_id", "handle_notes", "handled_at"), F.col("handled_at")).alias("_a"))
              .withColumn("_hit", F.lit(True)))
    j = incidents.join(latest, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    changed = {
        "status": F.lit("handled"),
        "handler_id": F.col("_a.handler_id"),
        "handle_notes": F.col("_a.handle_notes"),
        "handled_at": F.col("_a.handled_at"),
    }
    return j.select(*[
        F.when(hit, changed[c]).otherwise(F.col(c)).cast(incidents.schema[c].dataType).alias(c) if c in changed
        else F.col(c)
        for c in incidents.columns])


def delete_incidents(incidents: DataFrame, ids: DataFrame) -> tuple[DataFrame, int]:
    """Deletes incidents by id; returns the remaining table and how many matched.

    ``ids`` has one column ``id``; an empty id list is an error.
    """
    ids = ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    if ids.isEmpty():
        raise ValueError("no incident ids given to delete")
    deleted = incidents.join(ids, "id", "left_semi").count()
    return incidents.join(ids, "id", "left_anti"), deleted


def page(df: DataFrame, order: list, skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + limit`` in the given order (a top-k, not a full sort)."""
    out = df.orderBy(*order)
    if skip:
        out = out.offset(skip)
    return out.limit(limit)


def page_after(df: DataFrame, time: str, after: tuple | None = None, limit: int = 100) -> DataFrame:
    """The next ``limit`` rows, newest first by ``time`` (missing ones last), then by id descending.

    ``after`` is the (time, id) of the last row seen; without it, the first page is returned. Earlier pages are not read
    again: the condition reaches the scan, so a late page costs no more than the first. Rows that arrive in between shift
    nothing.
    """
    if after:
        seen, last_id = after
        older = F.col(time).isNull() & (F.col("id") < last_id)
        if seen is not None:
            at = F.lit(as_timestamp(seen)).cast("timestamp_ntz")
            older = F.col(time).isNull() | (F.col(time) < at) | ((F.col(time) == at) & (F.col("id") < last_id))
        df = df.where(older)
    return page(df, [F.desc_nulls_last(time), F.desc("id")], 0, limit)


def list_incidents(incidents: DataFrame, rules: DataFrame, users: DataFrame, status: str | None = "pending",
                   skip: int = 0, limit: int = 100, after: tuple | None = None) -> DataFrame:
    """The incident list page: newest first, with target label, threshold text and handler.

    ``after`` continues from the last row seen, see ``page_after``, instead of skipping rows.

    The target is the project, else ``Billing: <account>``, else ``-``. The
    threshold shows as ``+N%`` when the incident's rule is a growth rule, else
    in dollars.
    """
    inc = incidents if not status else incidents.where(F.col("status") == status)
    top = page_after(inc, "created_at", after, limit) if after else page(inc, [F.desc_nulls_last("created_at"), F.desc("id")], skip, limit)
    r = rules.select(F.col("id").alias("_rid"), F.col("alert_type").alias("_type"))
    u = users.select(F.col("id").alias("_uid"), F.col("username"))
    j = top.join(r, top["alert_config_id"] == r["_rid"], "left").join(u, top["handler_id"] == u["_uid"], "left")

    def nonempty(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    target = (F.when(nonempty("project_id"), F.col("project_id"))
              .when(nonempty("billing_account_id"), F.concat(F.lit("Billing: "), F.col("billing_account_id")))
              .otherwise(F.lit("-")))
    pct = F.round(F.col("threshold").cast("decimal(38,6)") * 100, 0).cast("decimal(38,0)").cast("string")
    threshold = F.when(F.col("_type") == "relative", F.concat(F.lit("+"), pct, F.lit("%"))).otherwise(
        money_text("threshold"))
    return j.select("id", "created_at", target.alias("target"), money_text("cost").alias("cost_text"),
                    threshold.alias("threshold_text"), "status", "username").orderBy(F.desc_nulls_last("created_at"), F.desc("id"))
