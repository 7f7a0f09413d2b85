"""Bronze layer: the full raw payload of every fetched document, stored once per run."""
