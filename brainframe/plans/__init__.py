"""End-to-end jobs over the study tables."""
