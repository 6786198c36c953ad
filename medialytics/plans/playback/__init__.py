"""Playback analytics: webhook events, watch history, streaming views and ML models."""
