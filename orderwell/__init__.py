"""orderwell: procurement analytics on Spark.

A library of DataFrame and Structured Streaming jobs over a procurement
system's feeds: purchase orders, suppliers, products and categories.  It
loads and repairs the feeds, searches, sorts and pages orders, walks the
category tree safely when it contains cycles, computes spend statistics and
supplier scorecards, detects and grades anomalous orders, and applies
batches or streams of edits and bulk approve/reject/flag jobs with
per-command outcomes, job progress and change events.

Every operator is a function from DataFrames to a DataFrame; only the
modules in ``sources`` and ``streaming`` read or write files.
"""

from orderwell.session import configure, work_dir

__all__ = ["configure", "work_dir"]
