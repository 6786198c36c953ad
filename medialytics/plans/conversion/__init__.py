"""Queries on the conversion of imported videos and its reliability."""
