"""shredline: config-driven ingestion of JSON documents into relational tables,
with freshness gating, partial upserts and change-log export, on Spark."""

__version__ = "0.1.0"
