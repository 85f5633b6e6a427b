"""Multi-step plans: the alert check, the ingest syncs, the account sync and the backtest."""
