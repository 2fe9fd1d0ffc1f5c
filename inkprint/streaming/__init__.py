"""Structured Streaming jobs over article deliveries and the tables they maintain."""
