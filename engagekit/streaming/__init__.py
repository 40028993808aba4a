"""Structured Streaming versions of the rollups and landings."""
