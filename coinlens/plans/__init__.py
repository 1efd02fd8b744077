"""End-to-end jobs: each reads tables, writes its outputs and returns a result DataFrame."""
