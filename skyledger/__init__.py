"""skyledger: daily weather for capital cities as Spark DataFrame jobs.

The package lands the responses of a country-list service and a daily weather
archive, cleans them into a country dimension and a daily fact table, upserts
both so that re-runs are safe, and answers rankings, summaries, top-k reports
and data-quality checks over the stored tables.

Modules:

- ``sources``: explicit schemas, table readers, the HTTP fetch operator.
- ``functions``: column expressions (JSON payload parsing, measure coercion,
  exact rounding).
- ``operators``: DataFrame -> DataFrame building blocks (flattening,
  unnesting, upserts, fetch statistics, checks, analytics).
- ``plans``: the analytical views, reports and the load jobs.
- ``streaming``: Structured Streaming versions of the loads and monitors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
