"""Streaming versions of the jobs, built on Structured Streaming."""
