"""The monitor as a Structured Streaming query."""
