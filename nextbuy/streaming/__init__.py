"""Streaming versions of the cleaning, profiling and feature jobs."""
