"""Operators bound to a folder of input tables.

Each function takes ``(spark, data_dir)`` (plus optional settings), reads the tables it
needs under their declared schemas, and returns the result DataFrame without side effects.
The ``run_*`` functions of the same modules are the jobs that also write their outputs.
"""
