"""Analytics operators, implemented as DataFrame transformations.

Event DataFrames must match the output of ``appgauge.sources.tables``, including ``event_date``.
Operators do not write output, but they checkpoint intermediate results that they reuse.
"""
