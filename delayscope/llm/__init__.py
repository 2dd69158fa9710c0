"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames, selects the columns it needs before anything
else (further columns of a table never clash with its own) and leaves its
result as a DataFrame.  Intermediate tables go to the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""
