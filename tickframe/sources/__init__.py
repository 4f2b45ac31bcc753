"""Readers and writers of landed feeds, logs and stored tables."""
