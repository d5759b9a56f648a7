"""Reusable DataFrame transformations for feeds, models and checks, and their underlying skew-handling utilities."""
