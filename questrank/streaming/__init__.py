"""Structured Streaming twins of the batch jobs: payload ingestion, user state and session statistics."""
