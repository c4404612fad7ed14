"""End-to-end jobs that compose operators and write state and outputs."""
