"""Readers and writers at the edges of the jobs."""

from salescope.sources.sales import read_sales, read_table

__all__ = ["read_sales", "read_table"]
