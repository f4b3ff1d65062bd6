"""Seismic event feeds on Spark.

Landed GeoJSON feed documents are validated and flattened into typed event rows, loaded into a
date-partitioned event table with insert-if-absent semantics (in batch or with Structured
Streaming), republished as flat JSON messages, and summarised for a dashboard. Every step is a
DataFrame transformation, so the same code serves a laptop and a cluster.
"""

__version__ = "0.1.0"
