"""caremap: Spark-native analytics for healthcare facility registries.

The package cleans and geocodes a raw facility registry, scores the evidence
behind every claimed capability, audits data quality, compares trust-weighted
supply with district survey need, serves search and referral queries, and keeps
a registry copy current from a change feed.  Every operator is a plain
``DataFrame -> DataFrame`` function or a ``Column`` builder, so Catalyst plans
each job end to end.

Subpackages:

* ``functions``  -- reusable ``Column`` expressions (text rules, parsing, bands).
* ``sources``    -- readers for the lookup payloads and table sinks.
* ``operators``  -- cleaning, enrichment, scoring, audit, gap and search logic.
* ``streaming``  -- change-feed reading, merging and Structured Streaming sync.
* ``plans``      -- ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
