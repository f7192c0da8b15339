"""Runnable jobs. Each takes (spark, source, settings) and returns a DataFrame."""
