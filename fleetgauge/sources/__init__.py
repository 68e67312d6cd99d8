"""Telemetry sources: the monitoring server's API and Parquet exports of its data."""
