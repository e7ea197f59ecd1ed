"""Structured Streaming over the landing stage."""
