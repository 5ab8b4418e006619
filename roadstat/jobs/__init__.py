"""Runnable jobs of (spark, source_dir, ...) over the raw tables."""
