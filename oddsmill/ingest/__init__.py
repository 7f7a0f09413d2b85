"""Parses the requested event list and landed HTTP responses into documents and failure records."""
