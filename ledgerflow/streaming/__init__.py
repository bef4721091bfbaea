"""Structured Streaming jobs over bank drop files and the audit log."""
