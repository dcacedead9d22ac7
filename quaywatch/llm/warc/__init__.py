"""Web archives (WARC) compressed with Zstandard."""
