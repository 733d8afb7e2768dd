"""Prescriber exclusion-risk analytics on Spark.

The package rolls published prescription lines up into provider profiles,
links them to industry payments by name and place, labels providers found on
the program exclusion list, derives model features (including drugs chosen by
grouped t-tests), trains and compares four classifiers, and segments providers
with k-means. Every step is a DataFrame transformation; results, from metrics
to ROC curves, are tables.
"""

__version__ = "0.1.0"
