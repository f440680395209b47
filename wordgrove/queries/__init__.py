"""Predefined queries for the reading service, using its default settings.

Each takes a session and ``sf_dir``, a folder with the tables of :mod:`wordgrove.sources.tables`,
and returns a DataFrame. Intermediate outputs are written to the shared scratch folder; call
:mod:`wordgrove.plans` or :mod:`wordgrove.streaming` to customize the output path and settings.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL where possible. The tests
compare the results of the two.
"""
