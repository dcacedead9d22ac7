"""Pack tokenized documents into training sequences."""
