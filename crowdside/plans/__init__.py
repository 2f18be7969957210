"""Batch jobs that modify the store. Rerunning an interrupted job completes it."""
