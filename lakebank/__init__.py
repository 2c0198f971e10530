"""lakebank: a Spark-native ELT and analytics library for retail-bank records.

Raw landing files (JSON arrays of customers, accounts, cards, instant PIX
transfers and card purchases) are loaded into an append-only bronze layer with
row lineage, typed and merged into four silver tables, and turned into a gold
star schema and analytical reports.  Every step is a DataFrame transformation,
so Catalyst plans it and it runs the same on a laptop or a cluster.
"""

__version__ = "0.1.0"
