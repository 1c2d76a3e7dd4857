"""Similarity search over record tables, built on Spark DataFrames.

The package turns mixed categorical and numeric record columns into
standardised vectors, hashes them with random projections, finds records
within a radius of prototypes or probes, finds nearest neighbours, builds
anomaly-cluster prototypes, scores anomalies from membership probabilities,
audits match quality and assembles comparison tables.

Layout:

* ``functions``  column expressions (vector arithmetic, calendar parts,
  probability-text parsing)
* ``sources``    table loading, record tables, sinks and model storage
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read tables and write results
* ``streaming``  Structured Streaming variants of the encoding and matching jobs
"""

__version__ = "0.1.0"
