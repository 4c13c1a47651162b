"""End-to-end jobs that combine operators and models and write to a warehouse."""
