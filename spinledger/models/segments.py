"""Player segmentation using k-means on standardized habit features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.concurrency import run_concurrently
from spinledger.models.features import HABIT_FEATURES, repartition_for_training
from spinledger.sources.storage import Location

# Floating-point sums depend on row order; rounding to this precision makes them reproducible.
_STABLE_DECIMALS = 9
_MAX_ITERATIONS = 100

# Training converges once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.005


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and segment centroids in the standardized feature space."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        players: DataFrame,
        features: Sequence[str] = HABIT_FEATURES,
        num_segments: int = 6,
        starts: int = 3,
    ) -> Segmentation:
        """Fit k-means on `players` with `starts` different seeds and keep the lowest-cost model."""

        def aggregate_features(agg_fn) -> Column:
            values = (F.zeroifnull(agg_fn(name)) for name in features)
            return F.array(*(F.round(value, _STABLE_DECIMALS) for value in values))

        row_count, means, stddevs = players.agg(
            F.count("*"), aggregate_features(F.avg), aggregate_features(F.stddev_pop)
        ).first()
        base_model = cls(features, means, stddevs, centres=[[0.0] * len(features)])
        if not row_count:
            return base_model
        train_df = repartition_for_training(
            players.select(*features), row_count, features
        )
        vectors = train_df.select(
            array_to_vector(F.array(*base_model._scaled())).alias("features")
        )

        def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
            # Only the row solver handles fewer distinct points than clusters.
            kmeans = KMeans(
                k=num_segments,
                seed=seed,
                maxIter=_MAX_ITERATIONS,
                tol=_TOLERANCE,
                solver="row",
            )
            model = kmeans.fit(vectors)
            centroids = (
                centroid.round(_STABLE_DECIMALS).tolist()
                for centroid in model.clusterCenters()
            )
            return round(
                model.summary.trainingCost / row_count, _STABLE_DECIMALS
            ), sorted(centroids)

        fit_tasks = (partial(fit_with_seed, seed) for seed in range(starts))
        _, centroids = min(run_concurrently(players.sparkSession, fit_tasks))
        return replace(base_model, centres=centroids)

    def _scaled(self) -> list[Column]:
        feature_stats = zip(self.features, self.means, self.deviations, strict=True)
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in feature_stats
        ]

    def assign(self, players: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid."""
        point = self._scaled()

        def squared_distance(centroid: Sequence[float]) -> Column:
            return sum(
                (value - coord) ** 2
                for value, coord in zip(point, centroid, strict=True)
            )

        candidates = (
            F.struct(
                squared_distance(centroid).alias("distance"),
                F.lit(index).alias("segment"),
            )
            for index, centroid in enumerate(self.centres)
        )
        return players.withColumn(
            "segment", F.array_min(F.array(*candidates))["segment"]
        )

    def save(self, file: Location) -> None:
        """Write the model to a new JSON file."""
        file.write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, file: Location) -> Segmentation:
        """Load a model written by `save`."""
        return cls(**json.loads(file.read_text()))
