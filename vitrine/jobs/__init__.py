"""Batch jobs. Each writes its output, is safe to rerun, and leaves the previous output intact on failure."""
