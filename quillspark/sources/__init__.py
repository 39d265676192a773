"""Readers for the corpus tables and CSV drops, and writers for reports."""
