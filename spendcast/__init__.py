"""Customer lifetime value analytics on Spark: from a transaction log to scored customers."""

from spendcast.settings import Settings
from spendcast.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse"]
