"""Readers and writers for datasets, CSV exports, output tables and scratch space."""
