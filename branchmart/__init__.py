"""Stock and sales reporting for a multi-branch distributor, on Spark.

The package turns ERP stock answers and invoice-line exports into the
reports a distributor's branches work from: the article-by-branch stock
matrix, the month-to-date sales summary with its freshness marker, monthly
backfills, data-quality checks and sales analytics.  Every operator is a
``DataFrame -> DataFrame`` function; I/O sits at the edges in ``sources``
and ``sinks``; ``plans`` composes them into the jobs a data team runs.
"""

__all__ = ["columns", "session"]
