"""Technical indicators, a random forest and weekly ratings for investment funds, on PySpark."""

__version__ = "0.1.0"
