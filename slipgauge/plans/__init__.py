"""Analytical queries, expressed as DataFrame plans over the source tables.

A function that takes ``(spark, source)`` is a complete query; ``source`` is a directory of tables or an open
:class:`~slipgauge.sources.tables.SourceTables`. The other functions are transformations shared by queries and jobs.
"""
