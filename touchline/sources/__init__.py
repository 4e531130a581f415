"""Readers for the feed and its archives, and the output store."""
