"""Readers and writers: declared-schema tables, CSV, JDBC shards, nested records, posts."""
