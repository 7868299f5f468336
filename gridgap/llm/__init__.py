"""Operators that prepare web text for language-model training.

Each module holds one operator on DataFrames and a thin query of
(spark, base_dir) that applies it to a whole landed table.
"""
