"""kerbstone: parking-ticket ingestion, cleansing and star-schema loading on Spark.

Subpackages:

- ``functions``: column expressions that clean hand-typed ticket fields.
- ``operators``: generic DataFrame operators (lookups, insert-only merges,
  surrogate keys, data-quality checks, profiling).
- ``sources``: readers and writers (landing zone, staging, lookups, key-range scans).
- ``plans``: the parking-ticket model: dimension and fact builders, the load,
  and the reports over the star.
- ``streaming``: Structured Streaming versions of landing, loading and reporting.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
