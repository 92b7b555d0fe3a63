"""End-to-end jobs that chain operators and store their results."""
