"""Batch jobs.

A job is a function of ``(spark, inputs)`` that returns its result as a DataFrame; see
:class:`pricelens.sources.tables.Tables` for the supported forms of ``inputs``. Jobs that persist
tables write them to the ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
