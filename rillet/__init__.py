"""rillet: streaming and lakehouse analytics jobs on Spark DataFrames.

The library reads message topics, landing folders and lakehouse tables,
validates and deduplicates them, keeps running aggregates and change logs,
loads streams into catalog tables and answers reporting queries over the
results.  Every job is a DataFrame, Spark SQL or Structured Streaming plan;
Python runs inside Spark tasks only where a user-written function is the
point of the job.

Packages:

* ``rillet.sources``   - readers for the raw tables, topics and landing folders
* ``rillet.functions`` - column expressions: tokens, names, payment validation
* ``rillet.operators`` - reusable DataFrame operators (running totals,
  change logs, as-of joins, graph reachability, sketches, ...)
* ``rillet.sinks``     - file and table writers (text, rolling files,
  change records, idempotent table appends)
* ``rillet.streaming`` - Structured Streaming jobs
* ``rillet.plans``     - the batch jobs, one function per report
"""

__all__ = ["session"]
