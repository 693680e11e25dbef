"""Operators for preparing language-model training data.

One module per operator; each holds the operator over any DataFrame and a
report of the form ``(spark, tables_dir)`` that applies it to a whole table.
"""
