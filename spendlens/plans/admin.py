"""Table changes from the settings and incident pages, with their writes and audit entries.

Each plan writes the next table beside the stored one, appends the audit entries
the change calls for, and swaps the table in; so it may be the very table that
the plan has read. Read tables with ``swaps.read_stored``: it finishes a swap
that was stopped. Running a plan again changes nothing and logs nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_timestamp
from spendlens.operators import incidents as N
from spendlens.operators import rules as R
from spendlens.operators import triage as T
from spendlens.operators.ledgers import audit_entries
from spendlens.plans.swaps import stage_table, swap_in
from spendlens.session import materialize
from spendlens.sources import schemas, sinks

# Most incident ids listed in one audit entry; larger deletions write several entries.
IDS_PER_AUDIT_ENTRY = 500


def _replace(tables: dict[str, DataFrame], audit_path: str | None = None, actions: DataFrame | None = None) -> list[DataFrame]:
    """Replaces the table at each path, after logging ``actions``; returns the stored tables."""
    staged = {path: (stage_table(rows, path), rows) for path, rows in tables.items()}
    if audit_path:
        logged = sinks.read_if_present(actions.sparkSession, audit_path, schemas.AUDIT_LOGS)
        materialize(audit_entries(actions, logged)).write.mode("append").parquet(audit_path)
    for path, (folder, rows) in staged.items():
        swap_in(rows.sparkSession, path, folder)
    return [rows.sparkSession.read.schema(rows.schema).parquet(path) for path, (_, rows) in staged.items()]


def handle_incidents(incidents: DataFrame, actions: DataFrame, incidents_path: str, audit_path: str) -> DataFrame:
    """Marks incidents handled, writes the table, and logs one entry per handled incident."""
    done = actions.join(incidents.select("id"), "id", "left_semi").select(
        F.col("handler_id").alias("user_id"), F.lit("handle_incident").alias("action"),
        F.concat(F.lit("Handled incident "), F.col("id").cast("string")).alias("details"), F.col("handled_at").alias("created_at"))
    return _replace({incidents_path: N.handle_incidents(incidents, actions)}, audit_path, done)[0]


@dataclass
class Deletion:
    remaining: DataFrame
    deleted: int


def delete_incidents(incidents: DataFrame, ids: DataFrame, incidents_path: str, audit_path: str,
                     user_id: int | None, at) -> Deletion:
    """Deletes incidents by id, writes the table, and logs the ids deleted.

    Ids are listed in entries grouped by id range (``IDS_PER_AUDIT_ENTRY`` × 8
    ids wide), so no single entry or task collects an unbounded list.
    """
    remaining, n = N.delete_incidents(incidents, ids)
    hit = ids.select(F.col("id").cast("bigint").alias("id")).distinct().join(incidents.select("id"), "id", "left_semi")
    ranked = hit.withColumn("_chunk", F.floor(F.col("id") / F.lit(IDS_PER_AUDIT_ENTRY * 8)))
    entries = (ranked.groupBy("_chunk")
               .agg(F.array_join(F.sort_array(F.collect_list(F.col("id").cast("string"))), ",").alias("_ids"))
               .select(F.lit(user_id).cast("int").alias("user_id"), F.lit("delete_incidents").alias("action"),
                       F.concat(F.lit("Deleted incidents "), F.col("_ids")).alias("details"),
                       F.lit(as_timestamp(at)).cast("timestamp_ntz").alias("created_at")))
    return Deletion(_replace({incidents_path: remaining}, audit_path, entries)[0], n)


def triage_incidents(usage: DataFrame, rules: DataFrame, incidents: DataFrame, incidents_path: str, audit_path: str,
                     user_id: int | None, at) -> DataFrame:
    """Deletes pending incidents that are repeats, lost their rule or no longer breach; returns each pending one's outcome.

    One audit entry gives the number deleted; there is none when nothing was.
    """
    outcomes = materialize(T.triage_incidents(usage, rules, incidents))
    cleared = outcomes.where(F.col("outcome") != "open")
    entry = (cleared.agg(F.count("*").alias("n")).where(F.col("n") > 0)
             .select(F.lit(user_id).cast("int").alias("user_id"), F.lit("triage_incidents").alias("action"),
                     F.concat(F.lit("Deleted pending incidents: "), F.col("n").cast("string")).alias("details"),
                     F.lit(as_timestamp(at)).cast("timestamp_ntz").alias("created_at")))
    _replace({incidents_path: incidents.join(cleared, "id", "left_anti").select(incidents.columns)}, audit_path, entry)
    return outcomes


def delete_rules(rules: DataFrame, incidents: DataFrame, ids: DataFrame, rules_path: str,
                 incidents_path: str) -> tuple[DataFrame, DataFrame]:
    """Deletes rules and their incidents; writes both tables."""
    next_rules, next_incidents = R.delete_rules(rules, incidents, ids)
    # The incidents go first: a rule that is still there when a run stops is deleted by the next one.
    next_incidents, next_rules = _replace({incidents_path: next_incidents, rules_path: next_rules})
    return next_rules, next_incidents


def upsert_rules(rules: DataFrame, changes: DataFrame, rules_path: str) -> tuple[DataFrame, DataFrame]:
    """Applies valid changes, writes the rule table, and returns it with the rejected changes."""
    nxt, rejected = R.upsert_rules(rules, changes)
    rejected = materialize(rejected)
    return _replace({rules_path: nxt})[0], rejected
