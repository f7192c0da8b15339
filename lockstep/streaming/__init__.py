"""Structured Streaming jobs that incrementally update warehouse tables as quotes arrive."""
