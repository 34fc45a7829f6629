"""Structured Streaming entry points for the loads, with exactly-once writes to the warehouse."""
