"""Photos: importing exports, browsing, search and duplicate detection."""
