"""panelkit: Spark DataFrame operators and jobs for daily entity-by-day panels.

A daily panel has one row per entity (a country or a sub-national location) and
day. The package cleans raw feeds, converts country codes, fills calendar gaps,
computes rolling sums and week-on-week growth, interpolates cumulative series,
normalises by population and bins values. The jobs in :mod:`panelkit.plans`
compose those operators into a star schema, chart-ready datasets and data
quality reports; :mod:`panelkit.streaming` keeps some of them current from
feeds read as streams.

Everything runs as Spark DataFrame plans built from built-in expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and keeps the
work inside whole-stage code generation.
"""

__version__ = "0.1.0"
