"""Structured Streaming jobs: topic to panel, first arrivals, trend scoring and landing ingest.

Every job checkpoints its progress, and each micro-batch writes into its own
``batch_id=<n>`` folder with overwrite, so a retried batch replaces its
earlier attempt instead of appending twice. State that must survive batches
(days already stored, lines already published) lives in those output tables.
"""
