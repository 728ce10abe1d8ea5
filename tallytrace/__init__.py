"""Fraud analytics for accounting ledgers, written as Spark jobs."""

__version__ = "0.1.0"
