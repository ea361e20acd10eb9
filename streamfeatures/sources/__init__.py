"""Readers for landing tables and record streams, and synthetic generators."""
