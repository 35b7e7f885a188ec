"""Readers for match tables, delivered files and stored models, and writers for result tables."""
