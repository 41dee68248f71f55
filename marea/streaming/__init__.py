"""Structured Streaming jobs: feeds, catch observations and the request log
processed as files land, with exactly-once results across restarts."""
