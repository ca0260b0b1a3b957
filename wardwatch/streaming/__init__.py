"""Structured Streaming jobs over the complaint event topic."""
