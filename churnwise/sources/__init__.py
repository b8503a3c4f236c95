"""Readers and writers: bronze tables, raw feeds, routing lines and layered snapshots."""
