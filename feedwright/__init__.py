"""feedwright: land dirty daily feeds and turn them into trusted analytical tables on Spark.

Layers:

* ``functions``  - Column-level helpers: trimming, null tokens, strict date and number parsing,
  derived member and transaction attributes.
* ``sources``    - reading the feed tables, landing raw lines with file lineage, the audit log,
  numbering lines of raw text files.
* ``operators``  - reusable DataFrame operators: rule routing, latest-wins selection, keyed
  merge, consecutive numbering, skew-aware joins, data-quality checks.
* ``plans``      - the loyalty-programme pipeline built from those operators: members,
  redemptions, marts, checks and whole runs.
* ``streaming``  - Structured Streaming versions of landing and merging.
"""

from feedwright.sources.feeds import FeedTables

__all__ = ["FeedTables"]
