"""Metrics over the whole channel graph, computed with iterative joins and aggregations.

Edges are DataFrames with the columns ``source`` and ``target``. Every iteration is written to the shared
checkpoint directory, so query plans stay short and losing an executor recomputes at most one iteration.
"""
