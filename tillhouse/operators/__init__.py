"""Reusable DataFrame operators for data loads and analytics."""
