"""Production model persistence and customer ranking."""
