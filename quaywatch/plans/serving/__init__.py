"""Account positions: data generation, table layout, and single and batch lookups."""
