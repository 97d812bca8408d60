"""Readers and writers: typed table scans, CSV, JDBC, event logs and topic frames."""
