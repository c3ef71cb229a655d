"""Jobs: operators wired to their inputs and outputs.

Every public function taking ``(spark, data_dir)`` reads the landing tables
stored as ``<data_dir>/<table>.parquet`` and returns a DataFrame. Jobs that
write (refreshes, exports, catalog publishing) write below the session's
shared working folder (``spark.checkpoint.dir``) and return what they wrote,
read back from storage.
"""
