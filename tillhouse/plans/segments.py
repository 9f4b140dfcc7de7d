"""Customer segmentation: k-means on standardised recency, frequency and monetary (RFM) features, labelled by spend."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import clustering
from tillhouse.operators.rfm import (
    FEATURES,
    STANDARDISED_FEATURES,
    Scaling,
    customer_features,
    features_as_of,
    quarterly_features,
)
from tillhouse.operators.star import Star
from tillhouse.runtime import run_in_parallel
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

SEGMENTS = "customer_segments"
SEGMENT_MOVES = "segment_moves"

# Segment labels, in descending order of mean spend.
LABELS = ("High-Value Loyal", "Steady Regulars", "At-Risk", "Low-Engagement")

# Initial cluster centres for the first refresh, as standardised (recency, frequency, monetary) values.
DEFAULT_CENTRES = ((-1, 3, 3), (-1, 1, 1), (0, 0, 0), (2, -1, -1))

_MODEL = "segment model"
_CENTRES = "segment centres"


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: feature scaling parameters, plus a cluster centre and label for each segment."""

    scaling: Scaling
    centres: list[list[float]]
    labels: list[str]

    @classmethod
    def train(
        cls, customers: DataFrame, labels: Sequence[str] = LABELS, seed: int = 42
    ) -> "SegmentModel":
        """Fit one segment per label, or fewer if there are too few distinct customers.

        Segment 0 has the highest mean spend.
        """
        scaling = Scaling.of(customers)
        results = clustering.fit(
            scaling.standardise(customers),
            STANDARDISED_FEATURES,
            [len(labels)],
            seed=seed,
        )
        centres = results[0].centres.tolist() if results else []
        # Break ties in mean spend by lower recency. Compare rounded values first to ignore floating-point noise.
        centres.sort(
            key=lambda centre: (
                -round(centre[2], 10),
                round(centre[0], 10),
                -centre[2],
                centre[1],
            )
        )
        return cls(scaling, centres, list(labels[: len(centres)]))

    @classmethod
    def load(cls, store: Store) -> "SegmentModel":
        """Load the most recently saved model from the store."""
        if not (saved := store.mark(_MODEL)):
            raise LookupError(f"{store.root} holds no segment model")
        return cls(Scaling(**saved["scaling"]), saved["centres"], saved["labels"])

    def save(self, store: Store) -> None:
        """Save the model to the store, overwriting the previous one."""
        store.set_mark(_MODEL, asdict(self))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest centre's `segment` and `segment_label`. Return no rows if the model has no centres."""
        if not self.centres:
            return customers.selectExpr(
                "*", "int(NULL) AS segment", "string(NULL) AS segment_label"
            ).limit(0)
        assigned = clustering.assign(
            self.scaling.standardise(customers),
            STANDARDISED_FEATURES,
            np.array(self.centres),
        )
        segmented = assigned.selectExpr(*customers.columns, "cluster AS segment")
        return segmented.withColumn(
            "segment_label", F.get(F.lit(self.labels), "segment")
        )


def fit_segments(
    star: Star, labels: Sequence[str] = LABELS, seed: int = 42
) -> DataFrame:
    """Fit a model and return the features, `segment` and `segment_label` of every customer with sales."""
    customers = customer_features(star)
    return SegmentModel.train(customers, labels, seed).assign(customers)


def profile_segments(assignments: DataFrame) -> DataFrame:
    """Return the feature means and customer count of each segment, highest mean spend first."""
    means = (
        F.expr(f"double(sum({name})) / count(*) AS avg_{name}") for name in FEATURES
    )
    segments = assignments.groupBy("segment_label").agg(
        *means, F.count("*").alias("num_customers")
    )
    return segments.orderBy(F.desc("avg_monetary"), "avg_recency")


def sizes(assignments: DataFrame) -> DataFrame:
    """Return the `count` of customers per segment, largest first."""
    return (
        assignments.groupBy("segment_label")
        .count()
        .orderBy(F.desc("count"), "segment_label")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardised RFM features for every customer with sales."""
    customers = customer_features(Star.open(spark, data_dir))
    return Scaling.of(customers).standardise(customers)


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[str] = LABELS,
    seed: int = 42,
    store_dir: str | None = None,
) -> DataFrame:
    """Cluster the customers into one segment per label, save the assignments as CSV and log each segment's profile."""
    assignments = fit_segments(Star.open(spark, data_dir), labels, seed)
    _, profiles = run_in_parallel(
        spark,
        lambda: Store(spark, store_dir).export(SEGMENTS, assignments),
        profile_segments(assignments).collect,
    )
    for profile in profiles:
        log.info(
            "%s: mean recency %.1f, frequency %.1f, spend %.2f; %d customers", *profile
        )
    return assignments


def segment_profile(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Profile the saved segments, fitting and saving them first if the store has none."""
    return profile_segments(_get_or_create_segments(spark, data_dir, store_dir))


def segment_sizes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count the customers in each saved segment, fitting and saving the segments first if the store has none."""
    return sizes(_get_or_create_segments(spark, data_dir, store_dir))


def _get_or_create_segments(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    store = Store(spark, store_dir)
    if not store.has(SEGMENTS):
        store.export(SEGMENTS, fit_segments(Star.open(spark, data_dir)))
    return store.read(SEGMENTS)


def segment_count_sweep(
    spark: SparkSession, data_dir: str, *, most: int = 8, seed: int = 42
) -> DataFrame:
    """Compare k-means fits for k = 2 to `most` by the fraction of variance explained."""
    features = customer_rfm(spark, data_dir)
    results = clustering.fit(
        features, STANDARDISED_FEATURES, range(1, most + 1), seed=seed
    )
    metrics = {
        "k": pa.array([len(result.sizes) for result in results[1:]], pa.int32()),
        "num_customers": pa.array(
            [result.sizes.sum() for result in results[1:]], pa.int64()
        ),
        "total_cost": pa.array([results[0].cost for _ in results[1:]], pa.float64()),
        "cost": pa.array([result.cost for result in results[1:]], pa.float64()),
        "explained": pa.array(
            [1 - result.cost / results[0].cost for result in results[1:]], pa.float64()
        ),
        "smallest_segment": pa.array(
            [result.sizes.min() for result in results[1:]], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(metrics))


def refresh_segments_from_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    centres: Sequence[Sequence[float]] | None = None,
    iterations: int = 20,
    store_dir: str | None = None,
) -> DataFrame:
    """Warm-start k-means from existing centres, so that segment IDs stay stable across refreshes.

    Initialises from `centres`, falling back to the centres saved by the last refresh, then to `DEFAULT_CENTRES`.
    Saves the final centres and returns each customer's nearest `segment` and standardised `distance` to its centre.
    """
    store = Store(spark, store_dir)
    features = customer_rfm(spark, data_dir)
    initial_centres = np.array(
        centres or store.mark(_CENTRES) or DEFAULT_CENTRES, float
    )
    (result,) = clustering.run_kmeans(
        features, STANDARDISED_FEATURES, [initial_centres], iterations
    )
    store.set_mark(_CENTRES, result.centres.tolist())
    assigned = clustering.assign(features, STANDARDISED_FEATURES, result.centres)
    return assigned.selectExpr(
        "customer_id", "cluster AS segment", "sqrt(squared) AS distance"
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_through: date = date(2023, 12, 31),
    store_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on sales up to `trained_through`, then label every customer as of that date and now.

    Current labels use the same model, without retraining. Customer counts per label transition are logged and saved
    as `segment_moves`. Returns no rows if the training data has fewer distinct customers than there are labels.
    """
    store = Store(spark, store_dir)
    features_before, features_after = features_as_of(
        Star.open(spark, data_dir), trained_through, date.max
    )
    SegmentModel.train(features_before).save(store)

    model = SegmentModel.load(Store(spark, store.root))
    labels_before = model.assign(features_before).selectExpr(
        "customer_id", "segment_label AS label_before"
    )
    labels_after = model.assign(features_after).selectExpr(
        "customer_id", "segment_label AS label_after"
    )
    migration = labels_before.join(labels_after, "customer_id", "right").filter(
        F.lit(len(model.labels) == len(LABELS))
    )
    for row in store.overwrite(
        SEGMENT_MOVES, migration.groupBy("label_before", "label_after").count()
    ).collect():
        log.info("From %s to %s: %d customers", *row)
    return migration


def rfm_quarterly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's RFM features at each quarter end, including quarters without purchases."""
    return quarterly_features(Star.open(spark, data_dir))
