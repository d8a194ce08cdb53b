"""Reusable DataFrame operators: enrichment, rollups, changes, merges, graphs."""
