"""Detection of statements affected by a notice: saved queries, detection runs and prioritization."""
