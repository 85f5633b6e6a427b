"""Structured Streaming jobs: the live daily rollup and the alert check per micro-batch."""
