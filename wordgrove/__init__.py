"""Binary text classification with tree ensembles on Apache Spark."""

__version__ = "0.1.0"
