"""Paging by the last row seen, and the reports' table after a sync and a repair."""

import contextlib
import datetime as dt
import io

from spendlens.operators import reports as R
from spendlens.operators.incidents import page_after
from spendlens.session import work_dir
from spendlens.sources.readers import flatten_billing_export
from tests import helpers


def test_pages_follow_each_other_without_gaps(spark):
    times = [dt.datetime(2024, 1, 1, n // 3) if n % 5 else None for n in range(23)]  # ties and missing times
    rows = [(n, time) for n, time in enumerate(times)]
    path = f"{work_dir(spark, 'pages')}/rows"
    spark.createDataFrame(rows, "id long, created_at timestamp_ntz").repartition(3).write.parquet(path)
    table, seen, after = spark.read.parquet(path), [], None
    while page := page_after(table, "created_at", after, 4).collect():
        assert len(page) == 4 or len(seen) == 20
        seen += [r.id for r in page]
        after = page[-1].created_at, page[-1].id
        if len(seen) == 4:
            spark.createDataFrame([(99, dt.datetime(2024, 1, 2))], "id long, created_at timestamp_ntz").write.mode("append").parquet(path)
            table = spark.read.parquet(path)  # a newer row moves no later page
    assert seen == [n for n, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[0]), reverse=True)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        page_after(table, "created_at", (dt.datetime(2024, 1, 1, 3), 9), 4).explain("formatted")
    assert "LessThan(created_at" in plan.getvalue()


def reports_of(rows, spark):
    summary = R.usage_summary(rows, helpers.accounts(spark, ("A1", "one")), helpers.projects(spark, ("p1", "C", "R")), min_cost=5)
    return [*map(str, summary.collect())], [*map(str, R.usage_trend(rows, min_cost=5).collect())]
