"""End-to-end jobs.  Each takes a session and a folder of Parquet tables
(``readings``, ``feed_lines``, ``patient_records``, ``window_rollups``,
``workbook_files``) and returns its result as a DataFrame."""
