"""Streaming ETA-bias features on Spark.

The package turns two ride event streams (starts and ends) into per-city
sliding-window features: it ingests JSON records, joins starts to ends within a
time bound, enforces named data-quality rules, averages the estimate error over
30-minute windows sliding by one minute, keeps the newest closed window per
city and publishes the windows as a keyed feature table.

Sub-packages:

* ``sources``   - table and record-stream readers, synthetic generators
* ``functions`` - column expressions: payload codecs, time measures, text keys
* ``operators`` - column-agnostic DataFrame -> DataFrame operators
* ``plans``     - the ride jobs composed from the operators
* ``streaming`` - Structured Streaming sinks, drains and stateful jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
