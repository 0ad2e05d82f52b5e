"""Readers for the topic, CSV export files and the legacy store exports."""
