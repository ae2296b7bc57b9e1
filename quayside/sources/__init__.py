"""Data sources: landing directories in any file format, and SQL databases."""
