"""Batch jobs. Each reads tables from a data directory, applies operators and returns the result.

Jobs that write data take a directory as ``output`` or ``log``, defaulting to a new directory
under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with an independent
reference implementation in DuckDB SQL, which the tests compare job results against.
"""
