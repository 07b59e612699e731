"""Gaugeline: ingestion, cleaning, analysis and monitoring of sensor telemetry on Apache Spark."""

__version__ = "0.1.0"
