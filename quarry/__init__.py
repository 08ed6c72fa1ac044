"""quarry: PySpark jobs for order exports, word counts, route-graph distances and registers.

Subpackages:

- ``quarry.functions``: column expressions (tokenizing, CSV fields, JSON values, draws,
  predicates);
- ``quarry.sources``: input tables, keyed output tables, text files read as numbered lines;
- ``quarry.operators``: DataFrame operators for each domain, and the as-of lookup;
- ``quarry.plans``: one function per job, taking ``(spark, data_dir)``;
- ``quarry.streaming``: Structured Streaming versions of the long-running jobs.
"""
