"""Toxicity scores learned by weak supervision."""
