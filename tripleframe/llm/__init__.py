"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one thin job of
the form ``job(spark, tables_dir)`` that applies it to a whole stored table.
"""
