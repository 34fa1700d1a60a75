"""The analytics, as functions from DataFrames to a DataFrame, grouped by subject.

``events`` (compaction, delay flags), ``state`` (shipment state, latest
events, merges), ``warehouses``, ``regions``, ``sla``, ``risk``, ``alerts``,
``routes``, ``metrics`` (dashboard aggregates), ``shipments`` (listings and
report extracts), ``executive``, ``delivery``, ``conform`` and ``model``.
"""
