"""Structured Streaming jobs: landing, bronze loading and keeping the fact current."""
