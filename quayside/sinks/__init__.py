"""Data sinks: append-only tables, updatable tables and directories of whole files."""
