"""Reusable DataFrame transformations shared by the streaming jobs and batch plans."""
