"""Inbox analytics for two-way text message logs, on Apache Spark."""

__version__ = "0.1.0"
