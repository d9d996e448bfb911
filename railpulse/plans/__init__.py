"""Jobs: each reads the named tables from a folder and runs one operator chain.

Every job has the signature ``job(spark, base_dir, **params) -> DataFrame`` and returns the
result lazily; writing side outputs is left to the ``write_*``/``run_*`` helpers next to it.
"""
