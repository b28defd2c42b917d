"""pathcast: annual energy-demand and emissions planning on Spark.

Workbooks land as a cell table; ``pathcast.queries`` turns them into load
checks, typed series, baseline and scenario forecasts, plan revisions and
profiles, and ``pathcast.plans.jobs`` stores them restart-safely.
"""
