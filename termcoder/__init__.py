"""termcoder: code free-text lists against a term dictionary, and build clean
vocabularies from lexicon files, as Spark DataFrame jobs.

Subpackages:

* ``functions``: column expressions (literal splitting, per-code-point
  lowercasing, format checks).
* ``sources``: table and text scans, and sinks (snapshot, append, partition
  replacement, atomic swap, keyed merge).
* ``operators``: composable DataFrame operators (term explosion, dictionary
  matching, lexicon tokenizing, ordering and windows, table checks).
* ``plans``: the jobs and reports built from them.
* ``streaming``: the same jobs over arriving data with Structured Streaming.
"""

__version__ = "0.1.0"
