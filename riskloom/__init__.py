"""riskloom: transaction-risk analytics as composable Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (scores, tiers, exact half-up means, CSV field parsing).
* ``sources``   - declared schemas and readers for the landed tables and raw CSV/JSON text.
* ``operators`` - DataFrame -> DataFrame building blocks (checks, merges, quality rules, reports).
* ``plans``     - end-to-end batch jobs that read tables, write outputs and produce reports.
* ``streaming`` - Structured Streaming versions of the jobs for files that keep landing.
"""

__version__ = "0.1.0"
