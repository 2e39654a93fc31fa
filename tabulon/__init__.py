"""tabulon: everyday business reports as lazy Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions with explicit NULL, precision and
  calendar rules (sort keys, exact means, year-month labels, text dates).
* ``operators`` - table-agnostic DataFrame -> DataFrame building blocks
  (latest record per key, gaps between group maxima, row-to-group
  comparisons, composite distinct counts, top-k).
* ``sources`` - where the input tables live and what they look like.
* ``plans`` - the named reports, each bound to the tables it reads.
* ``sinks`` - versioned result tables for jobs that update a stored result.
* ``streaming`` - incremental jobs that keep stored reports current.
"""

__version__ = "0.1.0"
