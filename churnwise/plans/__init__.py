"""Runnable jobs: each reads a data folder, runs one operator chain and, where
the job's purpose is to produce a table, writes it under the warehouse root."""
