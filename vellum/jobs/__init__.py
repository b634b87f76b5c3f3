"""Command-line entry points for whole catalogue jobs."""
