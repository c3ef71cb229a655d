"""quotelake: a Spark-native lake for equity-index quote data.

Raw price snapshots, fetched quote pages, daily index-composition files and
the sector-classification sheet are turned into a day-partitioned daily bar
fact and an instrument dimension, both published as catalog tables, plus a
set of analytical and data-quality reports over them.

Every transformation is a DataFrame -> DataFrame function so that Catalyst
can prune, push down and plan the whole job; I/O lives in ``sources`` and in
the jobs under ``plans`` and ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
