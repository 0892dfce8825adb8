"""Structured Streaming: topic transport, change feeds, stream joins and keyed state."""
