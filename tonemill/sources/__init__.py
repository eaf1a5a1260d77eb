"""Readers, writers and persisted tables shared across jobs."""
