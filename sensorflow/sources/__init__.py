"""Readers: telemetry tables, the hourly archive and XML drops."""
