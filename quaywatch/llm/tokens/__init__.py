"""Exact token ids and counts for texts of any length."""
