"""Queries on which titles to download to local storage, and the outcomes of past downloads."""
