"""spendlens: cloud-cost monitoring on Spark.

Rolls raw billing line items up into a daily cost table that absorbs late data,
reports spend by project, account and day, and evaluates a whole table of
threshold and growth rules in one Spark plan, producing deduplicated incidents
and ready-to-send notifications, in batch or with Structured Streaming.

Every transform takes and returns DataFrames and stays lazy; only the sinks in
``spendlens.sources.sinks`` and the plans in ``spendlens.plans`` run actions.
"""

__version__ = "0.1.0"
