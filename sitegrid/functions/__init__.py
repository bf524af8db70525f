"""Column functions (URLs, text) and the per-page HTML scanner."""
