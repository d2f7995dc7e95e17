"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with a general interface and a function of
(spark, tables_dir) that applies it to a whole table. Texts are read as they
are: operators keep every document unless filtering is their purpose.
"""
