"""Declarative data-quality checks over the built tables."""
