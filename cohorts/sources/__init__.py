"""Readers and writers for input tables, raw file deliveries and the output store."""
