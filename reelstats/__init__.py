"""reelstats: descriptive statistics, text frequencies and a ratings recommender on Spark.

The package is a set of plain functions over DataFrames:

* ``functions``  column expressions (strict number parsing, text normalisation, split hashes)
* ``sources``    readers for the raw tables and line feeds, and table writers
* ``operators``  reusable relational building blocks (statistics, word counts, splits, ALS)
* ``plans``      the named jobs: each reads a folder of tables and returns (and where
                 asked, writes) one result table
* ``streaming``  Structured Streaming versions of the ingest and running-count jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
