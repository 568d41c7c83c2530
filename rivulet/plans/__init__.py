"""Whole batch jobs, each ``(spark, folder) -> DataFrame`` over the tables in ``folder``.

``sensors`` (water levels), ``clickstream`` (traffic, marketing, ads), ``payments``
(reconciliation) and ``feeds`` (raw line ingestion and reports). ``*_SQL`` constants
state the same results in SQL, as an independent check.
"""
