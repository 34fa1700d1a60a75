"""Structured Streaming queries over the event topic (see ``ingest``)."""
