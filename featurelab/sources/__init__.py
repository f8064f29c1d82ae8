"""Readers and writers for tables, delimited files, shard files, saved models and snapshots."""
