"""Structured Streaming versions of jobs that must stay current as data arrives."""
