"""Readers for the pipeline's tables and the remote API."""
