"""Input schemas, readers, ingest of raw order lines and table writers."""

from buyerlens.sources.ingest import current_lines, latest_copies, rejected_lines
from buyerlens.sources.tables import fx_rates, order_lines, products, read_table, shoppers, stores

__all__ = [
    "current_lines", "latest_copies", "rejected_lines",
    "fx_rates", "order_lines", "products", "read_table", "shoppers", "stores",
]
