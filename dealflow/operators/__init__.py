"""Reusable DataFrame transformations of the deal pipeline."""
