"""Spark-native analytics for daily cumulative counts reported by region.

The library rolls subregional cumulative reports up to national daily series,
audits and profiles them, enriches them with vaccination, population and
economic indicators, derives rolling averages, growth and fatality rates,
detects epidemic waves, forecasts with Holt-Winters smoothing, clusters
countries by outcome and manages annotation and source document collections.

Every operator is a function from DataFrames to a DataFrame, so operators
compose with ``DataFrame.transform`` and stay lazy until an action runs.
"""

__version__ = "0.1.0"
