"""Readers for landing data, and writers for tables, reports and intermediate results."""
