"""rentgrid: rental-listing analytics on Spark.

Stored search-result pages of two property portals are turned into page,
bronze and silver listing layers, enriched with province, coordinates and
landmark distances, and queried through saved searches, summaries, map layers
and shortlists. Every operator is a DataFrame -> DataFrame (or Column ->
Column) function, so jobs compose with ``DataFrame.transform`` and run
unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
