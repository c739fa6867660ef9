"""Batch jobs, grouped by dataset.

Every job is a function ``job(spark, inputs, ...)`` that returns its main result as a DataFrame.
``inputs`` is a directory of tables, or a mapping from table name to path. Jobs that write data also
take an ``output`` directory. All other parameters are keyword-only.
"""
