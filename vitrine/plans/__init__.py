"""Predefined jobs and reports over a directory of input tables, each a function of ``(spark, data_dir)``.

A plan connects inputs to operators and jobs. Plans that write tables accept a ``warehouse``, which defaults to a
new one in the shared scratch directory. Each plan has a ``<PLAN>_SQL`` constant with a simple reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
