"""candlewick: market time-series analytics on Spark DataFrames.

Candles and ticker polls become hourly bars, technical indicators, rule signals,
labelled training sets and classifiers; a position ledger becomes profit and
loss, dashboards, risk exits and order intents.  Every job is a DataFrame plan
over all symbols at once.
"""
