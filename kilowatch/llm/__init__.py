"""Operators that prepare text corpora for language-model training.

Each module holds one operation on DataFrames; ``queries`` applies them to a
folder of tables. Code that runs inside tasks imports this package, so ship
it to the executors (``--py-files``) on a cluster.
"""
