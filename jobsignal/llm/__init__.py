"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` binds them to a folder of the input tables
``documents``, ``embeddings`` and friends. Native modules use DataFrame expressions only; the
others do array work on Arrow batches inside tasks that Spark partitions.
"""
