"""Credit-risk data preparation, reporting, modelling and scoring on Spark."""

__version__ = "0.1.0"
