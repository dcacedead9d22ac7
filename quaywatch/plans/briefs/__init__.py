"""Notice text parsing, prompt construction and impact brief generation."""
