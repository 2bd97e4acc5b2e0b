"""shopframe: set-oriented Spark jobs for an online clothing shop.

The shop's database answers one request at a time (one order, one employee,
one chat message).  Every job here answers for all keys at once, as a lazy
DataFrame plan over whole tables, so the same code serves a laptop sample and
a cluster reading the full history.

Layout:

* ``functions``  -- Column expressions shared by every job (text folding,
  status codes, number parsing, shop wall-clock time, JSON lists).
* ``sources``    -- typed readers for the raw shop tables, conformed ingest,
  CSV import and flat-file exports.
* ``operators``  -- DataFrame -> DataFrame jobs: reports, catalog, orders,
  reviews, workforce, messaging, similarity, intents and change application.
* ``plans``      -- entry points taking ``(spark, base_path, ...)`` that read
  the tables, run an operator and write the job's outputs.
* ``streaming``  -- Structured Streaming versions of the event-driven jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
