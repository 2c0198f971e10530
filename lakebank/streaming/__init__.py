"""Structured Streaming jobs: landing files to bronze, bronze to silver, and
running totals and alerts over arriving transactions."""
