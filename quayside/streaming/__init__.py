"""Incremental ingestion: each run processes the files added since the previous run, then stops."""
