"""Predefined queries over a directory of lab tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables also accept an `out_folder`. Reusing it resumes a study or stream from where it
stopped. If it is omitted, output goes to a new folder under the shared checkpoint directory.
"""
