"""leadspark: sales-funnel analytics on Apache Spark.

Raw API output from a CRM, a booking tool, a meeting recorder, a survey tool, a card
processor and a checkout processor lands as envelope rows with a JSON payload. The
library turns those rows into current tables, typed staging tables, identity bridges,
facts, marts, period reports, dashboard cuts and data-quality checks, all as lazy
DataFrame transformations that Catalyst plans and Spark runs at scale.

Entry points:

* ``leadspark.warehouse.Warehouse`` builds every table from a folder of raw tables.
* ``leadspark.jobs`` exposes one function per published table, taking
  ``(spark, raw_dir)`` and returning a DataFrame.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
