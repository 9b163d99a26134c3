"""Readers and writers for input tables, CSV deliveries, reports, scratch storage and incremental tables."""
