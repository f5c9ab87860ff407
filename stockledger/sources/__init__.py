"""Reading the raw ledger sheets and publishing reports."""

from stockledger.sources.tables import SchemaMismatch, conform, read_table
from stockledger.sources.publish import Store

__all__ = ["SchemaMismatch", "Store", "conform", "read_table"]
