"""Card transaction queries: profiling, fraud classification and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.ml.scaling import Scaler
from plumbline.operators.sampling import Population
from plumbline.session import checkpoint
from plumbline.sources.tables import read_table
from plumbline.studies import fraud
from plumbline.studies.fraud import FEATURES, KEY, LABEL, Classifiers, Clusters


def _read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def _build_classifiers(spark: SparkSession, folder: str) -> Classifiers:
    return Classifiers(_read_transactions(spark, folder)).stored()


def _sample_transactions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    transactions = _read_transactions(spark, folder).selectExpr(KEY, *columns, LABEL)
    return Population(transactions, KEY, fraud.SEED).without_replacement(
        fraud.SAMPLE_SIZE
    )


def card_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the missing count, mean, standard deviation, min, max and exact quartiles of each column."""
    return fraud.column_profile(_read_transactions(spark, folder))


def card_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each feature, overall and per class, in one pass."""
    return fraud.class_quartiles(_read_transactions(spark, folder))


def card_class_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean and standard deviation for fraudulent, legitimate and all transactions."""
    return fraud.class_moments(_read_transactions(spark, folder))


def card_class_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution (fraud vs. non-fraud) of the labeled transactions."""
    return fraud.class_shares(_read_transactions(spark, folder))


def feature_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the features, the amount and the label."""
    return fraud.correlations(_read_transactions(spark, folder))


def top_correlated_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the label and the ten features most positively correlated with fraud."""
    return fraud.top_correlations(_read_transactions(spark, folder))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the features of all transactions to zero mean and unit variance."""
    transactions = _read_transactions(spark, folder)
    return Scaler.fit(transactions, fraud.MEASURES).transform(transactions)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign valid transactions to an exact 70/30 train/test split, stratified by class."""
    return Classifiers(_read_transactions(spark, folder)).split.selectExpr(
        KEY, LABEL, "split"
    )


def train_fitted_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Scale both splits using statistics fitted on the training set only."""
    return Classifiers(_read_transactions(spark, folder)).scaled_by_training.selectExpr(
        KEY, LABEL, "split", *FEATURES
    )


def logistic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with regularized logistic regression."""
    return _build_classifiers(spark, folder).logistic()


def knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test set using exact k-nearest neighbors (k=3) from the training set."""
    return _build_classifiers(spark, folder).knn()


def knn_accuracy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute held-out k-NN accuracy for k from 1 to 9."""
    return _build_classifiers(spark, folder).knn_sweep()


def knn_approximate_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find three approximate nearest training neighbors per test transaction in one step, with high recall."""
    return _build_classifiers(spark, folder).approximate_neighbors()


def naive_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with Gaussian naive Bayes."""
    return _build_classifiers(spark, folder).naive_bayes()


def fraud_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute true and false positives at each alert threshold, for ROC and precision-recall curves."""
    return _build_classifiers(spark, folder).threshold_curve()


def decision_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid transaction's leaf and predicted class from a single unpruned decision tree."""
    return _build_classifiers(spark, folder).decision_tree()


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all transactions with k-means (k=2) to check whether fraud is separable without labels."""
    return Clusters(_read_transactions(spark, folder), ks=(2,)).members()


def kmeans_sample_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means (k=2) on a random sample of 50,000 transactions, small enough for a scatter plot."""
    return Clusters(
        checkpoint(_sample_transactions(spark, folder, *FEATURES)), ks=(2,)
    ).members()


def kmeans_inertia_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute k-means inertia for k from 1 to 8."""
    return Clusters(
        _read_transactions(spark, folder), ks=range(1, fraud.MAX_CLUSTERS + 1)
    ).inertia_curve()


def card_fixed_size_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample exactly 50,000 transactions without replacement, or all if there are fewer."""
    return _sample_transactions(spark, folder, "amount")
