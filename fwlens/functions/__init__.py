"""Column-level building blocks: every function maps Columns to a Column.

They compile to built-in Spark expressions, so they stay inside whole-stage
code generation and never round-trip through a Python worker.
"""
