"""optionlake: a Spark-native library for daily equity-options data.

It reads landed daily bar files, underlying aggregates and option-chain
snapshots, decodes OCC contract symbols, attaches the underlying's closes,
derives time to expiry and moneyness, labels whether each contract expired in
the money, reports on data quality, and trains, applies and evaluates a model
of that outcome.  Every operator is a lazy DataFrame-in, DataFrame-out
transform, so one job covers all underlyings at once and Catalyst plans the
whole flow.
"""

__version__ = "0.1.0"
