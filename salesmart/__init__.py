"""salesmart: a sales-funnel data mart on Apache Spark.

Raw CRM and finance exports are staged, expanded into bridge tables, joined
into a one-row-per-lead fact with acquisition cost and account value, and
reported as funnel rates and return per channel and segment.  Jobs live in
``salesmart.plans`` (functions of ``(spark, raw_dir)``); the reusable
``DataFrame -> DataFrame`` building blocks live in ``salesmart.operators``.
"""

__version__ = "0.1.0"
