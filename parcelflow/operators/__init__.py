"""Relational and domain operators over DataFrames.

``relational`` holds the generic building blocks (top-1 per key, neighbour
tests, ladders, snapshots); ``orders``, ``deliveries``, ``timecards``,
``pay`` and ``ingest`` hold the domain operators built from them.
"""
