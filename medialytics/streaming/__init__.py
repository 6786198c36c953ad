"""Structured Streaming jobs. Each ``start_*`` function takes an input stream and a dedicated output directory."""
