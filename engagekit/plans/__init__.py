"""End-to-end jobs: read feeds, write tables, report."""
