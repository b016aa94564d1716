"""Scaling, binary classifiers and clustering for tables of numeric features.

Models with few parameters score rows with a SQL expression. Nearest neighbors and the deep tree partition
the feature space into cells of bounded size, which are distributed by Spark and processed with NumPy.
"""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""
