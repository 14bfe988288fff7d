"""Readers for landing files and storage for tables, reports and intermediate results."""
