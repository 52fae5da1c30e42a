"""End-to-end jobs that read, validate and write warehouse tables."""
