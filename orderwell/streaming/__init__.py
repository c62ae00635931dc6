"""Structured Streaming jobs: bulk jobs and order edits applied as they arrive."""
