"""Readers and writers for declared tables, stores, delimited files and bucketed tables."""
