"""vitalwatch: windowed vital-sign monitoring and sustained-threshold alerts on Spark.

The library turns keyed sensor readings (patient vital signs) into
event-time window summaries and raises an alert when a measurement stays
above a threshold for successive windows.  The same rules run as batch
jobs over historical tables and as Structured Streaming queries over a
folder of arriving files.

Subpackages:

* ``sources``   -- table, CSV and spreadsheet readers and the CSV writer.
* ``functions`` -- Column expressions: key folding, event time, rounding,
  alert text.
* ``operators`` -- DataFrame -> DataFrame operators: windows, previous
  window, alert rules, streaks, positions, reports.
* ``streaming`` -- watermarked windows, the per-patient stateful detector,
  sinks and the live monitor.
* ``plans``     -- end-to-end jobs that read a folder of tables and return
  a result DataFrame.
"""

__version__ = "0.1.0"
