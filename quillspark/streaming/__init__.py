"""Structured Streaming jobs that keep the corpus tables current as passages arrive."""
