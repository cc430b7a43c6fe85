"""Batch jobs over the archive store and the lake."""
