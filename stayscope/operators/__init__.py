"""Reusable DataFrame transformations that do not write output."""
