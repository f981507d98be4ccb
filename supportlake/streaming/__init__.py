"""Structured Streaming ingestion of tickets and status-change events."""
