"""Batch jobs and reports over the archived topics and the typed history."""
