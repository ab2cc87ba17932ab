"""Read-only reports that run on either validated or raw tables."""
