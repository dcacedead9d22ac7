"""Monitor account-wide daily error rates for regressions caused by changes."""
