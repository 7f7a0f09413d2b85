"""Data quality checks that gate publishing, and audits of the upserted tables."""
