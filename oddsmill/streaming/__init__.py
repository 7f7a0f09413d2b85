"""Structured Streaming jobs that load the warehouse.

Each job processes the data that has landed since its last run and then exits, or keeps polling if
its source has a trigger interval. Records are ordered by run and fetch order, never by arrival, so
results are independent of micro-batch boundaries and replaying a batch after a crash is
idempotent. Responses can arrive many hours late, so no job uses a watermark.
"""
