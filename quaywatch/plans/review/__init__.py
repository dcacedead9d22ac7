"""Notice review: assessment edits, status boards, alerts and lists of outstanding work."""
