"""bulkframe: bulk loads and keyed lookups for multi-tenant tables, as Spark jobs.

The package maps nested input records onto typed flat rows, validates them against type,
null, uniqueness and reference rules, appends them to a per-tenant table either atomically
or batch by batch, exchanges them as lossless COPY-format CSV, and fetches rows by simple
or composite key sets. Everything is expressed with the DataFrame API so that Catalyst
plans the scans, joins and shuffles.
"""

from bulkframe.spec import BulkError, TableName, WriteResult

__all__ = ["BulkError", "TableName", "WriteResult"]
