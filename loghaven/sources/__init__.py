"""Readers of raw inputs and writers of derived tables."""
