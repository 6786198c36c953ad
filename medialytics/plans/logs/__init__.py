"""Service log monitoring."""
