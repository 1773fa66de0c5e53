"""Structured Streaming jobs over the event log: ingest, milestones and plate funnels."""
