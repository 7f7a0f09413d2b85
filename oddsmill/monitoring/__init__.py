"""The run ledger and operational metrics: failures, retries and table sizes."""
