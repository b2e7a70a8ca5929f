"""airshed: environmental monitoring analytics on Apache Spark.

Station air-quality readings, station-day weather, landed weather API
responses and a city renewable-share sheet are typed, joined, imputed and
deduplicated into one row per station and day, from which daily city KPIs,
AQI category counts, a clean-energy alignment flag and data-quality audits
are derived.  Every step is a lazy DataFrame plan built from Spark's own
functions, so Catalyst prunes, pushes down and pipelines the work.

Layout:

* ``functions``  -- column expressions (text parsing, unit conversion, labels)
* ``sources``    -- declared schemas, typed readers, JSON payloads, sinks
* ``operators``  -- DataFrame -> DataFrame building blocks (dedup, medians,
  enrichment, KPIs, calendars, audits, upserts)
* ``plans``      -- jobs over a folder of tables: ``job(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of the ingest and KPI jobs
"""

__version__ = "0.1.0"
