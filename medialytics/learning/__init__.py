"""Machine learning models: rewatch prediction, user preferences, per-user thresholds and the vector index."""
