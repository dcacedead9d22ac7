"""Duration and cost reports for tagged loads and benchmark statements, and load warehouse sizing recommendations."""
