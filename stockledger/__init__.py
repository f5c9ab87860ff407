"""stockledger: inventory and demand analytics for a small manufacturer, on Spark.

From opening stock records and a log of signed movements the library computes
each item's current units and weights, classifies its status, reports stock by
bulk, packaged and labelled tier, and sets open purchase orders and forecasts
against the stock on hand. Every step is a DataFrame transformation, so the
work is planned by Catalyst and runs distributed.
"""

__all__ = ["schemas"]
