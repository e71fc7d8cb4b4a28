"""Readers and writers for the raw tables, landing partitions and exports."""
