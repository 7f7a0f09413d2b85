"""Silver layer: typed tables with one row per series, event, event-series link and market."""
