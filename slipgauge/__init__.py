"""Data quality audits, KPIs and overdue-risk scoring for work-tracking data, built on Spark."""

__version__ = "0.1.0"
