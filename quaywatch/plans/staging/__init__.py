"""Bulk loading: unloading to stages, file size analysis and planning, and loading and compacting staged files."""
