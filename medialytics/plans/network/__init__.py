"""DNS filtering and web request routing."""
