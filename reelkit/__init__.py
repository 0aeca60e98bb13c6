"""reelkit: a PySpark toolkit for review-driven recommendation work.

It loads and normalises crawled review records, prepares labelled mail text,
mines frequent movie sets and association rules, trains alternating-least-squares
rating models, and scores them with rating and ranking metrics. Every step is a
plain function over Spark DataFrames or Columns, so Catalyst plans, prunes and
parallelises the whole job; nothing is gathered on the Spark driver.

Sub-packages:

* ``functions`` -- column expressions (id hashing, rating coercion, text steps).
* ``operators`` -- DataFrame-to-DataFrame steps (baskets, patterns, ALS, metrics).
* ``sources``   -- readers and writers for review JSON, mail lines and work folders.
* ``plans``     -- end-to-end jobs over a folder of input tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
