"""Pattern mining on the bipartite graph of stays and diagnoses.

The code system bounds the number of distinct diagnoses per stay regardless of row count, so a
stay's diagnoses can be collected in a single task. A diagnosis's stays are never collected this way.
"""
