"""rivulet: event-log analytics on Spark DataFrames, in batch and as streams.

The package is organised by what a job needs:

* ``sources``   - reading typed tables, text files, message topics and custom sources
* ``functions`` - column expressions: strict integer parsing, compact JSON rendering
* ``operators`` - DataFrame -> DataFrame building blocks (projections, layout,
  running aggregates, reconciliation, user functions)
* ``plans``     - whole batch jobs over a folder of tables, each ``(spark, folder) -> DataFrame``
* ``streaming`` - Structured Streaming forms of the stateful jobs
* ``sinks``     - writers to files, message topics, key-value stores, search indexes, databases
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
