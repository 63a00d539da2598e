"""Reusable DataFrame operators: rollups, data tests, profiles, splits, diffs."""
