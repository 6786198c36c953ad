"""Predefined queries over a directory of raw tables, with one package per domain.

Each public function in a ``queries`` module takes a SparkSession and that directory. Queries that write
output also take an ``out`` directory, which defaults to a new one under the shared checkpoint directory.
Queries expressible in plain SQL have a DuckDB equivalent in a file of the same name next to the module.
"""
