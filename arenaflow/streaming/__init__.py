"""Structured Streaming versions of the load: continuous packaging, routing, upserts and fetch health."""
