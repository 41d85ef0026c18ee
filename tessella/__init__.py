"""tessella: transfer-learning image classification as Spark jobs.

The package reads a corpus of images organised as ``<root>/<class>/<file>``,
selects and splits it reproducibly, turns images into feature vectors,
tunes and fits MLlib classifiers, scores saved models, measures them with
distributed metrics and writes the results, all as DataFrame operators.

Subpackages:

- ``sources``: reading the listing tables and resolving current versions.
- ``functions``: column expressions and small per-row helpers (hashing,
  PNG decoding, curve metrics, skew-safe ordered totals).
- ``operators``: corpus, selection and featurization operators.
- ``plans``: search runs, model scoring, tuning and the end-to-end jobs.
- ``sinks``: writers for subsets, predictions, feature tables and run logs.
- ``streaming``: Structured Streaming versions of the listing jobs.
"""

__version__ = "0.1.0"
