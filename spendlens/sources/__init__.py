"""Declared schemas, readers that conform stored tables, and sinks."""
