"""fxroll: currency-exchange trade roll-ups on Spark.

Raw JSON trade lines are validated, rolled up per (originatingCountry,
currencyFrom, currencyTo) key and stored; stored results can be inspected,
verified against an expected file and corrected by batch recomputation.
Batch and streaming jobs share the same DataFrame transformations.
"""

__version__ = "0.1.0"
