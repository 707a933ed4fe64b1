"""Structured Streaming versions of the flow's jobs and its stream reports."""
