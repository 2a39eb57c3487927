"""Reusable DataFrame transformations for any labelled numeric table."""
