"""Structured Streaming jobs: continuous staging, monthly totals and the inventory upsert."""
