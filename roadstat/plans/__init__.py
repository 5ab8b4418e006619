"""Composed plans: the warehouse build, incremental loads and reports."""
