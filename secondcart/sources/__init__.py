"""Readers for the marketplace extracts and storage for derived datasets."""
