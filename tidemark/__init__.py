"""tidemark: change capture and type-2 history for Spark tables.

The package is a set of schema-generic DataFrame transforms:

* ``functions`` - column expressions (canonical text, content keys, null-safe comparison, time).
* ``sources``   - reading and writing tables, landing a change log, file statistics and compaction.
* ``operators`` - keying, change capture, flattening, versioning, point-in-time reads, audits,
  layout and data-quality checks.
* ``plans``     - runnable jobs that read a directory of tables and compose the operators.
* ``streaming`` - Structured Streaming jobs that keep silver, history and monitors up to date.
"""

from tidemark.spec import HistorySpec, TRIPS

__all__ = ["HistorySpec", "TRIPS"]
