"""Profile fraudulent card transactions and compare fraud detection classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame

from plumbline.functions.literals import is_in, map_values
from plumbline.functions.numbers import finite_or_null, is_finite, safe_divide
from plumbline.ml.decision_tree import DecisionTree
from plumbline.ml.hashed_neighbors import similar_rows
from plumbline.ml.kmeans import Clustering, fit_kmeans
from plumbline.ml.logistic import LogisticModel
from plumbline.ml.metrics import confusion_counts, rates, threshold_curve
from plumbline.ml.naive_bayes import NaiveBayes
from plumbline.ml.neighbors import majority, nearest_neighbors, votes
from plumbline.ml.scaling import Scaler
from plumbline.operators import profiling
from plumbline.operators.correlation import correlation_matrix, top_correlated
from plumbline.operators.grouping import aggregate, union_all, value_shares
from plumbline.operators.sampling import stratified_split
from plumbline.session import scratch_table, small_frame
from plumbline.sources.store import StoreTransaction, StoreSnapshot

KEY, LABEL = "txn_id", "fraud_class"
MEASURES = (*(f"v{number}" for number in range(1, 29)), "amount")

# Study settings: the five features most correlated with fraud, the train/test split and model hyperparameters.
FEATURES = ("v4", "v11", "v2", "v19", "v27")
CLASS_LABELS = {0: "Class 0: No Fraud", 1: "Class 1: Fraud"}
SEED = 92
TEST_SHARE = Fraction(3, 10)
DEFAULT_NEIGHBORS = 3
MAX_NEIGHBORS = 9
MAX_CLUSTERS = 8
KMEANS_STARTS = 10
SAMPLE_SIZE = 50_000

_PREDICTED_CLASS = "int(fraud_probability > 0.5) AS predicted_class"


def has_finite_features(features: Sequence[str]) -> str:
    """Return a SQL predicate that checks all ``features`` are finite. They must be distinct ``MEASURES`` columns."""
    if not features or len(set(features) & set(MEASURES)) < len(features):
        raise ValueError(
            f"Features must be different columns among {', '.join(MEASURES)}, not {list(features)}."
        )
    return "(" + " AND ".join(map(is_finite, features)) + ")"


def column_profile(transactions: DataFrame) -> DataFrame:
    """Compute missing value counts, moments and exact quartiles for every measure and the label."""
    return profiling.describe(transactions, {name: name for name in (*MEASURES, LABEL)})


def class_quartiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate quartiles of every measure, overall and per class."""
    return profiling.approximate_quartiles(
        transactions, MEASURES, LABEL, list(CLASS_LABELS)
    )


def class_moments(transactions: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of every measure, overall and per class."""
    return profiling.class_moments(transactions, MEASURES, LABEL, list(CLASS_LABELS))


def class_shares(transactions: DataFrame) -> DataFrame:
    """Return the class distribution of the labeled transactions."""
    label_expr = f"{map_values(LABEL, CLASS_LABELS)} AS class_label"
    return value_shares(transactions, LABEL).selectExpr(
        LABEL, label_expr, "row_count", "share_pct"
    )


def correlations(transactions: DataFrame) -> DataFrame:
    """Return the correlation matrix of the measures and the label."""
    return correlation_matrix(transactions, (*MEASURES, LABEL))


def top_correlations(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return the correlation matrix of the label and the measures most positively correlated with it."""
    return top_correlated(correlations(transactions), LABEL, count)


def feature_ranking(transactions: DataFrame) -> DataFrame:
    """Return every measure with its ``position`` by signed correlation with fraud, descending with nulls last."""
    ranked = top_correlations(transactions, len(MEASURES)).filter(
        "position_a > 1 AND position_b = 1"
    )
    return ranked.selectExpr(
        "position_a - 1 AS position", "column_a AS feature", "correlation"
    )


def find_invalid_rows(
    transactions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the transactions that cannot be used for training or evaluation, with a ``reason`` column."""
    has_features = has_finite_features(features)
    invalid_rows = transactions.filter(
        f"({has_features} AND {is_in(LABEL, CLASS_LABELS)}) IS NOT TRUE"
    )
    return invalid_rows.selectExpr(
        "*", f"IF({has_features}, 'bad_label', 'missing_feature') AS reason"
    )


def label_audit(
    transactions: DataFrame, seed: int = SEED, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Pair each valid transaction with ``k`` approximate nearest neighbors over all standardized measures, one per row.

    A transaction is ``suspect`` if more than half of its neighbors have the other class. The search ignores labels.
    """
    valid_rows = transactions.filter(
        f"{has_finite_features(MEASURES)} AND {is_in(LABEL, CLASS_LABELS)}"
    )
    neighbors = similar_rows(
        Scaler.fit(valid_rows, MEASURES).transform(valid_rows),
        KEY,
        LABEL,
        MEASURES,
        k,
        seed,
    )
    suspect_expr = f"2 * size(filter(neighbors, other -> other.neighbor_class != {LABEL})) > size(neighbors) AS suspect"
    exploded = neighbors.selectExpr("*", suspect_expr).selectExpr(
        "*", "posexplode(neighbors) AS (place, other)"
    )
    return exploded.selectExpr(
        KEY,
        "place + 1 AS neighbor_no",
        LABEL,
        "other.neighbor_id",
        "other.neighbor_class",
        "other.distance",
        "suspect",
    )


def _filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'").drop("split")


def filter_test_split(df: DataFrame) -> DataFrame:
    """Return the test rows of ``df``, dropping its ``split`` column."""
    return df.filter("split = 'test'").drop("split")


@dataclass(frozen=True)
class FraudModel:
    """A scaler and the naive Bayes model fitted on its output. ``bayes`` is None if no model could be fitted."""

    scaler: Scaler
    bayes: NaiveBayes | None

    def score(self, transactions: DataFrame, *extra_cols: str) -> DataFrame:
        """Score a batch or streaming DataFrame. Rows with a missing feature are kept, with ``scored`` set to false."""
        features = list(self.scaler.means)
        can_score = (
            f"{has_finite_features(features)} IS TRUE" if self.bayes else "FALSE"
        )
        probability = self.bayes.probability() if self.bayes else "double(NULL)"
        scaled = self.scaler.transform(
            transactions.selectExpr(
                KEY, *extra_cols, f"{can_score} AS scored", *features
            )
        )
        scores = scaled.selectExpr(
            KEY,
            *extra_cols,
            "scored",
            f"IF(scored, {probability}, NULL) AS fraud_probability",
        )
        return scores.selectExpr("*", _PREDICTED_CLASS)

    def save(self, store_transaction: StoreTransaction) -> None:
        """Save the model in the metadata (``notes``) of ``store_transaction``, as it is only a few dozen numbers."""
        store_transaction.notes["fraud_model"] = asdict(self)

    @classmethod
    def load(cls, snapshot: StoreSnapshot) -> FraudModel:
        params = snapshot.notes["fraud_model"]
        return cls(
            Scaler(**params["scaler"]),
            params["bayes"] and NaiveBayes(**params["bayes"]),
        )


class Classifiers:
    """Four classifiers trained and evaluated on the same stratified split of the valid transactions.

    Logistic regression, naive Bayes and the k sweep use features standardized over all valid rows.
    The final k-NN model uses a scaler fitted on the training rows only.
    """

    def __init__(
        self,
        transactions: DataFrame,
        seed: int = SEED,
        features: Sequence[str] = FEATURES,
    ):
        self.seed, self.features = seed, features
        self._measured = transactions.filter(has_finite_features(features))
        self._labeled = stratified_split(
            self._measured, KEY, LABEL, list(CLASS_LABELS), TEST_SHARE, seed
        )
        self.split = self._labeled.selectExpr(KEY, LABEL, *features, "split")

    def stored(self) -> Classifiers:
        """Materialize the split so that training passes do not rescan the transactions. Returns ``self``."""
        self.split = scratch_table(self.split, "split")
        return self

    @cached_property
    def _scaler(self) -> Scaler:
        return Scaler.fit(self.split, self.features)

    @cached_property
    def _training_scaler(self) -> Scaler:
        return Scaler.fit(_filter_train_split(self.split), self.features)

    @property
    def scaled_by_training(self) -> DataFrame:
        """The split rows, standardized with training statistics only to avoid test set leakage."""
        return self._training_scaler.transform(self.split)

    def logistic(self) -> DataFrame:
        """Score the test rows with logistic regression. The result is empty if a class has no training rows."""
        scaled = self._scaler.transform(self.split)
        model = LogisticModel.fit(_filter_train_split(scaled), self.features, LABEL)
        probability = model.probability() if model else "double(NULL)"
        scores = filter_test_split(scaled).selectExpr(
            KEY, LABEL, f"{probability} AS fraud_probability"
        )
        return scores.selectExpr("*", _PREDICTED_CLASS).filter(
            "TRUE" if model else "FALSE"
        )

    @cached_property
    def fraud_model(self) -> FraudModel:
        """The naive Bayes model with its scaler, ready to be saved."""
        train = self._scaler.transform(_filter_train_split(self.split))
        return FraudModel(self._scaler, NaiveBayes.fit(train, self.features, LABEL))

    def naive_bayes(self) -> DataFrame:
        """Score the test rows with Gaussian naive Bayes. The result is empty if no model could be fitted."""
        return (
            self.fraud_model.score(filter_test_split(self.split), LABEL)
            .filter("scored")
            .drop("scored")
        )

    def threshold_curve(self) -> DataFrame:
        """Report detected and missed fraud in the test set at each whole-percent naive Bayes probability threshold."""
        test_rows = filter_test_split(self._labeled).selectExpr(
            "*", f"{finite_or_null('amount')} AS at_stake"
        )
        scores = self.fraud_model.score(test_rows, LABEL, "at_stake").filter("scored")
        return threshold_curve(scores, f"{LABEL} = 1", "fraud_probability", "at_stake")

    def decision_tree(self, test_only: bool = False) -> DataFrame:
        """Fit an unpruned decision tree and predict the leaf and class of all valid rows, or only the test rows."""
        tree = DecisionTree.fit(
            _filter_train_split(self.split), self.features, LABEL, self.seed
        )
        return tree.predict(
            filter_test_split(self.split) if test_only else self.split, KEY
        )

    def knn(self, k: int = DEFAULT_NEIGHBORS) -> DataFrame:
        """Classify the test rows by majority vote of their exact ``k`` nearest neighbors in the training set."""
        return self._neighbors(self.scaled_by_training, k).selectExpr(
            KEY,
            LABEL,
            f"{votes(k)} AS fraud_votes",
            f"{majority(k)} AS predicted_class",
            "try_element_at(neighbors, 1).neighbor_id AS nearest_id",
            "try_element_at(neighbors, -1).distance AS last_distance",
        )

    def knn_with_unlabeled(self, k: int) -> DataFrame:
        """Return :meth:`knn` votes and predictions for test and unlabeled rows, distinguished by ``split``."""
        unlabeled = self._measured.filter(f"{LABEL} IS NULL").selectExpr(
            KEY, LABEL, *self.features, "'unlabeled' AS split"
        )
        queries = self._training_scaler.transform(
            self.split.filter("split = 'test'").union(unlabeled)
        )
        neighbors = nearest_neighbors(
            queries,
            _filter_train_split(self.scaled_by_training),
            KEY,
            LABEL,
            self.features,
            k,
        )
        return neighbors.selectExpr(
            KEY,
            "split",
            LABEL,
            f"{votes(k)} AS fraud_votes",
            f"{majority(k)} AS predicted_class",
        )

    def approximate_neighbors(self, k: int = DEFAULT_NEIGHBORS) -> DataFrame:
        """Return one row per test row and training neighbor. The single-pass search may miss a few true neighbors."""
        neighbors = self._neighbors(self.scaled_by_training, k, exact=False)
        return neighbors.selectExpr(
            KEY, "posexplode(neighbors) AS (place, near)"
        ).selectExpr(
            KEY,
            "place + 1 AS neighbor_no",
            "near.neighbor_id",
            "near.neighbor_class",
            "near.distance",
        )

    def knn_sweep(self, max_k: int = MAX_NEIGHBORS) -> DataFrame:
        """Compute held-out accuracy for every k up to ``max_k`` from a single neighbor search."""
        correct_counts = ", ".join(
            f"count_if({majority(k)} = {LABEL})" for k in range(1, max_k + 1)
        )
        neighbors = self._neighbors(self._scaler.transform(self.split), max_k)
        totals = neighbors.selectExpr(
            "count(*) AS test_rows", f"array({correct_counts}) AS correct"
        )
        return totals.selectExpr(
            "*", "posexplode(correct) AS (place, correct_rows)"
        ).selectExpr(
            "place + 1 AS k",
            "test_rows",
            "correct_rows",
            f"{safe_divide('correct_rows', 'test_rows')} AS accuracy",
            "place + 1 = array_position(correct, array_max(correct)) AS is_best",
        )

    def _neighbors(self, scaled: DataFrame, k: int, exact: bool = True) -> DataFrame:
        return nearest_neighbors(
            filter_test_split(scaled),
            _filter_train_split(scaled),
            KEY,
            LABEL,
            self.features,
            k,
            exact,
        )


def compare_models(predictions: dict[str, DataFrame]) -> DataFrame:
    """Compute confusion matrix counts and rates for each model's test predictions, with fraud as the positive class."""
    spark = next(iter(predictions.values())).sparkSession
    model_dfs = [
        df.selectExpr(f"'{name}' AS model", LABEL, "predicted_class")
        for name, df in predictions.items()
    ]
    counts = aggregate(
        union_all(
            [
                *model_dfs,
                small_frame(spark, [(name,) for name in predictions], "model string"),
            ]
        ),
        ["model"],
        f"count({LABEL}) AS test_rows",
        f"count_if({LABEL} = 1) AS fraud_rows",
        *confusion_counts(f"{LABEL} = 1", "predicted_class = 1"),
    )
    return counts.selectExpr("*", *rates("test_rows"))


class Clusters:
    """k-means clustering on standardized features. Rows with missing features are excluded and labels are ignored."""

    def __init__(
        self,
        transactions: DataFrame,
        ks: Sequence[int],
        seed: int = SEED,
        features: Sequence[str] = FEATURES,
    ):
        valid_rows = transactions.selectExpr(KEY, LABEL, *features).filter(
            has_finite_features(features)
        )
        self.scaled = Scaler.fit(valid_rows, features).transform(valid_rows)
        self.by_k: dict[int, Clustering] = fit_kmeans(
            self.scaled, KEY, features, ks, KMEANS_STARTS, seed
        )

    def members(self, k: int = 2) -> DataFrame:
        """Return each transaction's cluster assignment, with the first two scaled features for plotting."""
        axis_exprs = (f"{name} AS {name}_scaled" for name in self.by_k[k].features[:2])
        return (
            self.by_k[k]
            .assign(self.scaled)
            .selectExpr(KEY, LABEL, *axis_exprs, "cluster", "squared_distance")
        )

    def inertia_curve(self) -> DataFrame:
        """Return the centers and inertia for each k, for choosing the number of clusters with the elbow method."""
        rows = [
            (k, model.row_count, model.centers.tolist(), model.inertia)
            for k, model in self.by_k.items()
        ]
        schema = "k int, row_count bigint, centers array<array<double>>, inertia double"
        return small_frame(self.scaled.sparkSession, rows, schema)
