"""corpusmill: build text-classification datasets and models with Spark.

The library turns landed raw text (dataset splits, CSV exports, web pages,
JSON API bodies and feeds) into a conformed corpus, profiles and cleans it,
labels it in batches with an automatic annotator, merges human review
choices, picks the most informative rows to label next, and trains and
evaluates TF-IDF classifiers. Every step is a DataFrame transformation, so
the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
