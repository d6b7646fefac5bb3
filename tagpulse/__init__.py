"""tagpulse: Spark-native analytics over crawled video records.

The package turns raw crawl output (JSON Lines or a document collection) into
tag leaderboards, daily publishing summaries, a tag co-occurrence graph and
engagement clusters. Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.

Layout:

* ``functions``  - column expressions (record schema, JSON acceptance rules,
  engagement scores, ranking helpers).
* ``sources``    - readers and writers at the edges (raw lines, document
  collection, crawler items, JSON Lines export, result tables).
* ``operators``  - DataFrame -> DataFrame analytics (rollups, leaderboards,
  graph measures, features and clustering).
* ``streaming``  - the rollups kept current from a folder of arriving files.
* ``plans``      - complete queries and jobs over a folder of input tables.
"""

__version__ = "0.1.0"
