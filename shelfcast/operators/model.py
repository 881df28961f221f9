"""The sales model: feature encoding, segments, and a registry of the tree models serving each segment."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.operators.editing import clean_records
from shelfcast.operators.encoding import Encoding
from shelfcast.operators.ensembles import (
    BOOSTED,
    FOREST,
    Ensemble,
    predict_with_ensembles,
)
from shelfcast.operators.segments import Segments


class RegistryError(LookupError):
    """Raised when the registry does not resolve to exactly one model for a segment."""


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry, with the R-squared of both model families at selection time, if known."""

    model_id: int
    segment_id: int
    ensemble: Ensemble
    deployed: bool = True
    forest_r2: float | None = None
    boosted_r2: float | None = None

    @property
    def family(self) -> str:
        """The model family: 'forest' or 'boosted'."""
        return self.ensemble.family


@dataclass(frozen=True)
class SalesModel:
    """A model that scores tables, inline records and streams in a single pass without a shuffle."""

    segments: Segments
    registry: tuple[RegisteredModel, ...]

    @property
    def encoding(self) -> Encoding:
        """The fitted feature encoding shared by the centroids and trees."""
        return self.segments.encoding

    @property
    def deployed(self) -> dict[int, RegisteredModel]:
        """The deployed model for each segment."""
        model_by_segment = {}
        for segment_id in self.segments.ids:
            deployed_models = [
                model for model in self.models_of(segment_id) if model.deployed
            ]
            if len(deployed_models) != 1:
                raise RegistryError(
                    f"segment {segment_id} needs one deployed model, but has {len(deployed_models)}"
                )
            model_by_segment[segment_id] = deployed_models[0]
        return model_by_segment

    def models_of(self, segment_id: int) -> list[RegisteredModel]:
        """Return all registered models for a segment, whether deployed or not."""
        return [model for model in self.registry if model.segment_id == segment_id]

    def best_of_each_family(
        self, segment_id: int, r2_by_model_id: Mapping[int, float | None]
    ) -> dict[str, RegisteredModel]:
        """Return the segment's best model per family by R-squared. Ties prefer the deployed model, then the highest ID."""

        def sort_key(model: RegisteredModel) -> tuple[float, bool, int]:
            score = r2_by_model_id[model.model_id]
            return -math.inf if score is None else score, model.deployed, model.model_id

        return {
            model.family: model
            for model in sorted(self.models_of(segment_id), key=sort_key)
        }

    def deploying(self, model_ids: Collection[int]) -> SalesModel:
        """Return a copy with only the given registry entries deployed."""
        registry = tuple(
            replace(model, deployed=model.model_id in model_ids)
            for model in self.registry
        )
        return SalesModel(self.segments, registry)

    def with_new_models(self, ensembles: Mapping[int, Ensemble]) -> SalesModel:
        """Return a copy with new models deployed for the given segments. Superseded models remain in the registry."""
        first_id = max((model.model_id for model in self.registry), default=-1) + 1
        new_models = (
            RegisteredModel(model_id, *entry)
            for model_id, entry in enumerate(ensembles.items(), first_id)
        )
        retained_ids = [
            model.model_id
            for segment_id, model in self.deployed.items()
            if segment_id not in ensembles
        ]
        return SalesModel(
            self.segments, (*self.deploying(retained_ids).registry, *new_models)
        )

    def score(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Clean and encode raw records, then add ``segment_id`` and ``predicted_sales``.

        Records with a missing or unknown category are dropped, or get null in both columns if ``keep_unknown`` is set.
        """
        return self.score_encoded(self.encoding.encode(clean_records(df), keep_unknown))

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``segment_id`` and ``predicted_sales`` to already encoded rows."""
        ensembles = {
            segment_id: model.ensemble for segment_id, model in self.deployed.items()
        }
        predicted_sales = predict_with_ensembles(self.encoding, ensembles, "segment_id")
        return self.segments.assign(encoded_df).withColumn(
            "predicted_sales", predicted_sales
        )


def select_best_family(forest_r2: float | None, boosted_r2: float | None) -> str:
    """Return the family with the higher R-squared, defaulting to the forest on a tie or an undefined score."""
    return (
        BOOSTED
        if None not in (forest_r2, boosted_r2) and boosted_r2 > forest_r2
        else FOREST
    )
