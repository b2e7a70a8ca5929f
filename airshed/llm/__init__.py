"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and the job
that applies it to a folder of tables.  Work is dealt out by Spark; inside a
task, texts are handled as Arrow batches with numpy.
"""
