"""Incremental ingestion of arriving archives with Structured Streaming."""
