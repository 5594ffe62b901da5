"""loghaven: turn raw clickstream log lines into warehouse-ready tables on Spark.

The package is a set of DataFrame -> DataFrame functions built from Spark's
built-in expressions:

* ``sources``   reading raw inputs and writing dictionaries, snapshots and day partitions
* ``functions`` column expressions (blank tests, the 32-bit string hash, geohash)
* ``operators`` table-level steps (parsing, rejects, graph, identity, geo, dimensions, reports)
* ``plans``     end-to-end jobs (geo dictionary, daily id mapping, daily preprocessing,
                warehouse rebuild with resume)
* ``streaming`` Structured Streaming versions of the daily jobs
"""

__all__ = ["schemas"]
