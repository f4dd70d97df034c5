"""Structured Streaming jobs for people-counter messages."""
