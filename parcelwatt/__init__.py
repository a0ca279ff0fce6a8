"""Residential electricity studies on Apache Spark, using appraisal rolls, maps and meter data."""

__version__ = "0.1.0"
