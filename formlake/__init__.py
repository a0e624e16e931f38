"""Load API responses from an online form service into a Spark warehouse and report on them."""

__version__ = "0.1.0"
