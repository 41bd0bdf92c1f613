"""Readers and writers for log files, source extracts, stored tables and the catalog."""
