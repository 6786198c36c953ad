"""Readers and writers: raw tables, JSON, logs, rule files, archives, folders, databases and stored tables."""
