"""The library's entry points.

Every job takes a SparkSession and a directory of input tables and returns a DataFrame. Options are
keyword-only. Jobs that write output take ``out_dir`` and return the rows as written. The ``sql`` directory has
a plain SQL reference implementation of each exact result, and the tests compare the jobs against it.
"""
