"""Readers and writers of the job tables."""
