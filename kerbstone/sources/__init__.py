"""Readers and writers: source tables, landing zone, staging, key-range scans."""
