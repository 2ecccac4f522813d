"""Structured Streaming over the landing folder of daily increment files."""
