"""A medallion-architecture warehouse for football prediction markets, built on Apache Spark.

Landed API responses are stored raw in bronze, typed and upserted into silver, validated, and
published as gold marts. `oddsmill.plans.jobs` runs the pipeline in batch mode and
`oddsmill.streaming` in streaming mode; `oddsmill.catalog` lists the built-in queries.
"""

from oddsmill.session import build_session
from oddsmill.sources.folders import open_warehouse
from oddsmill.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "open_warehouse"]
