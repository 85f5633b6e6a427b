"""DataFrame → DataFrame operators for ingest, alerting, incidents and reports."""
