"""Structured Streaming jobs: landing topics, continuous cleaning, counts and upserts."""
