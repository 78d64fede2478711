"""Read-only queries over the plant's tables.

Every public query takes ``(spark, source, **params)``: ``source`` is a folder
holding ``<table>.parquet`` files or a ``Tables`` object, and the result is a
lazy DataFrame.  Where a query's meaning can be stated in plain SQL, the
module keeps that SQL next to it as ``<QUERY>_SQL`` for testing.
"""
