"""Structured Streaming versions of the clickstream and moderation jobs."""
