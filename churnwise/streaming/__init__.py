"""Structured Streaming jobs: continuous feed ingest, daily engagement,
sessionization and critical-ticket alerts.

State that must survive restarts lives in Spark's checkpoint (source offsets,
operator state) and in committed Parquet tables under a warehouse root; each
micro-batch is applied at most once thanks to a ledger of committed batches.
"""
