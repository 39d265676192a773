"""quillspark: authorship attribution and text classification on Spark.

Labelled passages go in; corpus profiles, word and n-gram features,
logistic-regression and decision-tree classifiers, accuracies and word-level
explanations come out, all as Spark DataFrames.
"""

__version__ = "0.1.0"
