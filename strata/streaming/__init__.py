"""Structured Streaming jobs: word counts over arrival-time windows, running and seeded
state, log flattening and de-duplication, and topic consumers, with restart-safe sinks."""
