"""Reusable DataFrame transformations, independent of storage paths. ``plans`` composes them into jobs."""
