"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Spark handles
partitioning, joins and aggregation; within a task, Arrow and NumPy process blocks of a few
megabytes of text. Texts are never split, so task memory scales only with the longest text.
"""
