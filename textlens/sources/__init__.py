"""Readers and writers: review tables, raw JSON lines, trial logs, reports."""
