"""ordermart: a Spark-native retail sales warehouse.

The library stages order extracts, maintains a star schema (item, city,
customer and calendar dimensions plus a refund-aware sales fact) and reports
weekly customer retention. Transforms are plain DataFrame functions in
``operators`` and ``functions``; ``sources``, ``plans`` and ``streaming``
are the only modules that read or write storage; ``jobs`` holds ready-made
jobs that run the whole flow over a folder of feed tables.
"""

__version__ = "0.1.0"
