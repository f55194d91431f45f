"""Read input tables and publish results."""
