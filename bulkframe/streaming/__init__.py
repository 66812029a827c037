"""Structured Streaming jobs: loads, lookups and metrics over sources of unknown size.

Every job keeps a checkpoint, so a restart resumes where it stopped, and writes each
micro-batch to a folder named by its batch id, so a replayed micro-batch replaces its own
output instead of adding to it.
"""
