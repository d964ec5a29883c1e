"""Readers for input tables and writers for outputs in shared storage."""
