"""Spark MLlib models trained on the input tables: classification, regression, clustering and topic modelling."""
