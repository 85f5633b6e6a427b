"""Scans with declared schemas, and the conform-on-read steps for stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a folder of tables: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Scan a stored table with its declared schema (no inference)."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the service's tables from a folder of tables."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_billing_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw billing line items with the declared export schema."""
    return read_table(spark, path, schemas.BILLING_EXPORT, fmt)


def flatten_billing_export(raw: DataFrame) -> DataFrame:
    """Line items with the nested project and service ids lifted to columns.

    One row per input row; strings are kept exactly. Only the nested fields
    named here are read from the files.
    """
    return raw.select(
        "billing_account_id",
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service_description"),
        "usage_start_time", "usage_end_time", "export_time",
        "cost", "currency", "partition_date",
    )


def load_billing_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The flattened export as other jobs consume it."""
    return flatten_billing_export(read_billing_export(spark, path, fmt))


def conform_alert_rules(raw: DataFrame) -> DataFrame:
    """Stored rules with the defaults the later schema added.

    Legacy rows have no ``alert_type`` or ``dimension``; they are threshold
    rules on projects. Every other value, junk included, is kept as stored so
    that validation can report it.
    """
    return raw.withColumns({
        "alert_type": F.coalesce(F.col("alert_type"), F.lit("absolute")),
        "dimension": F.coalesce(F.col("dimension"), F.lit("project")),
    })


def load_incidents(raw: DataFrame) -> DataFrame:
    """Stored incidents in typed form.

    ``usage_date`` text becomes a date (NULL when it does not parse) and a
    missing status means pending.
    """
    return raw.withColumns({
        "usage_date": F.try_to_date(F.col("usage_date"), "yyyy-MM-dd"),
        "status": F.coalesce(F.col("status"), F.lit("pending")),
    })


def dedupe_project_info(projects: DataFrame) -> DataFrame:
    """One row per project from the keyless project dimension.

    When a project has differing rows, customer and sales rep are taken
    together from one of them, never mixed: a row with a customer name wins
    over one without, then the smallest name, then the smallest sales rep.
    """
    pick = F.struct(F.col("customer_name").isNull().alias("_cn"), F.col("customer_name").alias("customer_name"),
                    F.col("sales_rep").isNull().alias("_sn"), F.col("sales_rep").alias("sales_rep"))
    return (projects.groupBy("project_id")
            .agg(F.min(pick).alias("_p"))
            .select("project_id", "_p.customer_name", "_p.sales_rep"))


def flatten_account_pages(pages: DataFrame) -> DataFrame:
    """One row per account listed in the landed JSON pages.

    ``billingAccounts/`` is removed from the name; a missing name or display
    name becomes ``''``; a page without the array yields nothing; repeated
    accounts yield repeated rows, with their 0-based position on the page.
    """
    parsed = pages.select(
        "page_no", F.from_json("body", schemas.ACCOUNT_PAGE_BODY).alias("doc"))
    return (parsed
            .select("page_no", F.posexplode("doc.billingAccounts").alias("position", "acct"))
            .select(
                "page_no",
                F.col("position").cast("int").alias("position"),
                F.coalesce(F.replace(F.col("acct.name"), F.lit("billingAccounts/"), F.lit("")),
                           F.lit("")).alias("billing_account_id"),
                F.coalesce(F.col("acct.displayName"), F.lit("")).alias("display_name"),
            ))


def null_safe_key(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition that treats NULL as equal to NULL on every key column."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
