"""Run the incremental jobs on Structured Streaming sources."""
