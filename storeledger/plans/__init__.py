"""End-to-end jobs, grouped by business domain."""
