"""Load planning: time ranges, chunking and progress tracking."""
