"""Document quality filtering with heuristic rules or a trained classifier."""
