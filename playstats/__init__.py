"""playstats: a PySpark engine for music "recently played" feed analytics.

Landed feed responses (raw JSON) become a deduplicated play table; an artist
dimension is kept from landed artist lookups; marts, dashboard reads and
data-quality checks are DataFrame functions over those tables.

Subpackages:

* ``functions`` - column expressions (JSON shapes, image choice, name rules).
* ``sources``   - readers and writers for the landed and stored tables.
* ``operators`` - relational building blocks (items, plays, windows, ranking,
  the artist dimension).
* ``plans``     - marts, dashboard reads, quality checks and batch jobs.
* ``streaming`` - Structured Streaming forms of the ingest and load jobs.
"""

__version__ = "0.1.0"
