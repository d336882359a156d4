"""End-to-end jobs and reports over the sales tables."""
