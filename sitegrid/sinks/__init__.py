"""Writing the roster: datasets, versioned runs and per-site workbooks."""
