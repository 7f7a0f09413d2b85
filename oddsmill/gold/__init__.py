"""Gold layer: analyst-facing marts and the business queries that run on them."""
