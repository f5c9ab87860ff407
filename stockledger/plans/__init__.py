"""Jobs: each reads the raw tables under a folder and returns one report.

Every job takes ``(spark, root)`` and, where it needs a run date, ``as_of``.
The product, material and demand modules compose the operators; the refresh
module runs whole ledgers and publishes their reports together.
"""
