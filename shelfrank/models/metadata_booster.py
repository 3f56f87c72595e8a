"""Gradient-boosted trees trained on user and book metadata in addition to the latent factors.

Age and year are numeric features. Location, country, author and publisher have too high a cardinality for a tree, so
each is target-encoded as the smoothed mean and count of its training ratings. Training rows use out-of-fold
encodings to prevent target leakage: a rare author's mean would otherwise reveal the row's own rating.

Metadata and encodings are joined to the factor vectors first, so the ratings need only one join per side.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import BoosterConfig
from shelfrank.functions.demographics import country
from shelfrank.models.booster import Booster
from shelfrank.models.persistence import NotFittedError
from shelfrank.operators.factors import Factors, filter_scorable_pairs
from shelfrank.operators.joins import join_lookup, union_all
from shelfrank.sources.parquet import read_parquet, write_parquet
from shelfrank.sources.schemas import ITEM, PAIR_KEYS, SIDES, USER, Side
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import join_path

CATEGORICAL_COLUMNS = {
    USER: ["location", "country"],
    ITEM: ["book_author", "publisher"],
}
NUMERIC_COLUMN = {USER: "age", ITEM: "year_of_publication"}
NUM_FOLDS = 5
# Prior weight, in number of ratings, used to shrink each mean toward the global mean.
SMOOTHING = 20
# Sentinel below any valid age, year, mean or count, so a single tree split isolates missing values.
MISSING_VALUE = -1.0

_ENCODINGS = "encodings"


def with_metadata(factors: Factors, users: DataFrame, catalog: DataFrame) -> Factors:
    """Join ``CATEGORICAL_COLUMNS`` and ``NUMERIC_COLUMN`` from cleaned users and books to the factors; null if missing."""

    def join_metadata(side: Side, metadata: DataFrame) -> DataFrame:
        return factors.of(side).join(
            metadata.select(side.key, NUMERIC_COLUMN[side], *CATEGORICAL_COLUMNS[side]),
            side.key,
            "left",
        )

    return Factors(
        join_metadata(USER, users.withColumn("country", country(F.col("location")))),
        join_metadata(ITEM, catalog),
    )


def _fit_target_encodings(train: DataFrame, enriched_factors: Factors) -> DataFrame:
    """Compute the smoothed rating ``mean`` and ``count`` per ``category`` and ``value``, overall and out-of-fold."""
    global_mean = train.agg(F.avg("rating")).first()[0] or 0.0

    def aggregate_ratings(side: Side) -> DataFrame:
        totals = train.groupBy(side.key, "fold").agg(
            F.sum("rating").alias("sum"), F.count("*").alias("n")
        )
        enriched_totals = totals.join(enriched_factors.of(side), side.key)
        return enriched_totals.unpivot(
            ["fold", "sum", "n"], CATEGORICAL_COLUMNS[side], "category", "value"
        ).dropna()

    def target_encode(condition: Column) -> Column:
        total, count = (F.sum(F.when(condition, F.col(name))) for name in ("sum", "n"))
        mean = (total + SMOOTHING * global_mean) / (count + SMOOTHING)
        return F.struct(mean.alias("mean"), count.alias("count"))

    out_of_fold = F.array(
        *(target_encode(F.col("fold") != fold) for fold in range(NUM_FOLDS))
    )
    grouped = union_all(map(aggregate_ratings, SIDES)).groupBy("category", "value")
    encodings = grouped.agg(
        target_encode(F.lit(True)).alias("overall"), out_of_fold.alias("by_fold")
    )
    return encodings.select("category", "value", "overall.*", "by_fold")


def _append_side_features(
    pairs: DataFrame, side: Side, vectors: DataFrame, encodings: DataFrame
) -> DataFrame:
    """Append one side's factor vector and metadata to ``features``, using the encodings for each pair's ``fold``."""
    feature_columns = [F.col(NUMERIC_COLUMN[side])]
    for category in CATEGORICAL_COLUMNS[side]:
        encoding_lookup = encodings.filter(F.col("category") == category).select(
            F.col("value").alias(category), "by_fold"
        )
        vectors = (
            join_lookup(vectors, encoding_lookup, category, "left")
            .drop(category)
            .withColumnRenamed("by_fold", category)
        )
        feature_columns += [F.get(category, "fold")[name] for name in ("mean", "count")]
    metadata_features = F.array(
        *(
            F.coalesce(column.cast("double"), F.lit(MISSING_VALUE))
            for column in feature_columns
        )
    )
    feature_lookup = vectors.select(
        side.key,
        F.col("features").alias("vector"),
        NUMERIC_COLUMN[side],
        *CATEGORICAL_COLUMNS[side]
    )
    featurized = join_lookup(pairs, feature_lookup, side.key).withColumn(
        "features", F.concat("features", "vector", metadata_features)
    )
    return featurized.select(*pairs.columns)


def _with_features(
    pairs: DataFrame, enriched_factors: Factors, encodings: DataFrame
) -> DataFrame:
    pairs = pairs.withColumn("features", F.array().cast("array<double>"))
    for side in SIDES:
        pairs = _append_side_features(pairs, side, enriched_factors.of(side), encodings)
    return pairs


class MetadataBooster:
    """A ``Booster`` with target encodings. ``fit`` and ``predict`` take the factors returned by ``with_metadata``."""

    def __init__(self, config: BoosterConfig = BoosterConfig()) -> None:
        self.booster = Booster(config)
        self._encodings: DataFrame | None = None

    def fit(self, train: DataFrame, enriched_factors: Factors) -> "MetadataBooster":
        """Fit the target encodings and the trees on the ratings in ``train`` that have both user and item factors."""
        train_with_folds = materialize(
            filter_scorable_pairs(train, enriched_factors).withColumn(
                "fold", F.pmod(F.hash(*PAIR_KEYS), F.lit(NUM_FOLDS))
            )
        )
        encodings = materialize(
            _fit_target_encodings(train_with_folds, enriched_factors)
        )
        self.booster.fit(_with_features(train_with_folds, enriched_factors, encodings))
        self._encodings = encodings.drop("by_fold")
        return self

    @property
    def encodings(self) -> DataFrame:
        """The fitted target encoding (mean and count) for each value of each categorical column."""
        if self._encodings is None:
            raise NotFittedError("fit or load the boosted trees first")
        return self._encodings

    def predict(self, pairs: DataFrame, enriched_factors: Factors) -> DataFrame:
        """Add ``prediction`` to pairs that have both user and item factors, even if metadata is missing or unseen."""
        single_fold_encodings = self.encodings.withColumn(
            "by_fold", F.array(F.struct("mean", "count"))
        )
        featurized = _with_features(
            pairs.withColumn("fold", F.lit(0)), enriched_factors, single_fold_encodings
        )
        return self.booster.predict(featurized).drop("fold", "features")

    def save(self, path: str) -> None:
        """Save the trees to ``path`` and the encodings to a subdirectory, overwriting any existing model."""
        self.booster.save(path)
        write_parquet(self.encodings, join_path(path, _ENCODINGS))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MetadataBooster":
        """Load a saved model; fail if the trees or the encodings are missing."""
        model = cls()
        model.booster = Booster.load(spark, path)
        model._encodings = read_parquet(spark, join_path(path, _ENCODINGS))
        return model
