"""Reusable DataFrame transformations. Unrelated columns, including keys, pass through unchanged."""
