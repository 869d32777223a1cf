"""Product analytics for a social app with a news feed and a messenger, on Spark.

Jobs read two append-only event tables (``feed_actions`` and ``message_actions``) plus
two small registries (``ad_campaigns`` and ``experiments``) and return DataFrames:
audience and retention metrics, a daily activity mart, delivered reports, experiment
statistics and 15-minute anomaly alerts, in batch and as Structured Streaming jobs.

Layout:

* ``sources``   - table schemas, readers, validated ingest, partitioned sinks, kept state tables
* ``functions`` - Column-level helpers (time ranges, labels, ratios, hashing, text, p-values)
* ``operators`` - reusable DataFrame operators (tests, ranks, rolling bounds, resampling)
* ``plans``     - the analytics jobs, each a DataFrame-in / DataFrame-out function plus a
                  ``run_*`` entry that loads the tables from a folder
* ``streaming`` - streaming forms of slot metrics, alerts, ingest and the incremental mart
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
