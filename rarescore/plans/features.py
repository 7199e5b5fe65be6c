"""Feature preprocessing: validation, cleaning, selection, scaling and encoding."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.errors import InputError
from rarescore.operators.cleaning import clean_features
from rarescore.operators.codebook import Codebook, fit_codebook
from rarescore.operators.components import (
    PrincipalComponents,
    Projection,
    fit_components,
)
from rarescore.operators.duplicates import deduplicate_training, rows_per_task
from rarescore.operators.sampling import ClassCounts, count_classes
from rarescore.operators.scaling import Scaler, fit_scaler
from rarescore.operators.selection import (
    Verdict,
    selected_features,
    select_by_equality,
    select_by_variance,
)
from rarescore.operators.statistics import profile_features
from rarescore.operators.validation import (
    Screened,
    filter_rejected_rows,
    validate_rows,
    filter_valid_rows,
)
from rarescore.operators.vectors import Stage, apply_stages, to_vectors
from rarescore.packing import feature_names, preserve_exact_values, squeezed
from rarescore.plans.settings import JobSettings
from rarescore.session import cache_capacity, run_concurrently, stage_to_parquet
from rarescore.sources import files

logger = logging.getLogger(__name__)

# When a value lies exactly on a split threshold, the last bit of its scale factor decides the branch.
# That bit depends on summation order, so scale factors are rounded to keep reruns reproducible.
SCALE_DIGITS = 8

MODEL_FILE = "features.json"
STAGE_TYPES = {
    stage_type.__name__: stage_type for stage_type in (Scaler, Projection, Codebook)
}


@dataclass(frozen=True)
class FeatureModel:
    """A fitted preprocessing pipeline that transforms each row using only its own raw features."""

    settings: JobSettings
    inputs: Sequence[str]
    stages: Sequence[Stage]

    def clean(self, packed: DataFrame) -> DataFrame:
        """Clean valid rows for the first stage. Features must match ``inputs`` in name and order."""
        if feature_names(packed) != list(self.inputs):
            raise InputError(
                "the rows' features differ from those that the model was fitted to"
            )
        repair_code = self.settings.features.repair_code
        return clean_features(packed, self.settings.layout, repair_code=repair_code)

    def compact(self, packed: DataFrame) -> DataFrame:
        """Clean and binary-encode features for storage until the stages are applied."""
        return squeezed(self.clean(packed))

    def transform(self, packed: DataFrame) -> DataFrame:
        """Clean valid rows and apply all stages, returning features as arrays."""
        return apply_stages(self.clean(packed), self.stages)

    def vectors(self, packed: DataFrame) -> DataFrame:
        """Clean valid rows and apply all stages, returning features as vectors."""
        return to_vectors(self.clean(packed), self.stages)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``features.json`` in ``model_dir``, at full precision."""
        stages = [
            {"type": type(stage).__name__}
            | {
                name: np.asarray(values).tolist()
                for name, values in vars(stage).items()
            }
            for stage in self.stages
        ]
        payload = {
            "settings": self.settings.to_dict(),
            "inputs": list(self.inputs),
            "stages": stages,
        }
        files.write_json(spark, f"{model_dir}/{MODEL_FILE}", payload)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a saved model."""
        return files.exists(spark, f"{model_dir}/{MODEL_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FeatureModel":
        """Load a model written by ``save``."""
        if not cls.is_saved(spark, model_dir):
            raise InputError(f"there is no complete model in {model_dir}")
        payload = files.read_json(spark, f"{model_dir}/{MODEL_FILE}")
        stages = [
            STAGE_TYPES[stage["type"]](
                **{k: np.array(v) for k, v in stage.items() if k != "type"}
            )
            for stage in payload["stages"]
        ]
        return cls(
            JobSettings().changed(**payload["settings"]), payload["inputs"], stages
        )


@dataclass(frozen=True)
class Features:
    """A job's partially transformed rows and their fitted feature model.

    The ``pending`` stages are deferred until after filtering and shuffling, because encoding makes
    the rows many times wider.
    """

    model: FeatureModel
    packed: DataFrame
    pending: Sequence[Stage]

    def training_vectors(self) -> DataFrame:
        """Return ``id``, vectorised ``features`` and ``target`` for the training rows."""
        training_df = self.packed.filter("is_train").select("id", "features", "target")
        return to_vectors(training_df, self.pending)

    def scoring_vectors(self) -> DataFrame:
        """Return ``id`` and vectorised ``features`` for the scoring rows."""
        scoring_df = self.packed.filter("NOT is_train").select("id", "features")
        return to_vectors(scoring_df, self.pending)


class Preparation:
    """Validate a job's input and fit preprocessing stages, caching intermediate statistics.

    The input is read once and staged. If it is already Parquet and only a few passes follow, set
    ``staged=False`` to re-read it instead of copying it.

    Attributes:
        packed: The valid rows' cleaned features, with ``is_train``, ``id`` and ``target``. Staged
            features may be binary-encoded.
        rejected: The unmodified invalid rows, each with its ``reason``.
    """

    def __init__(
        self, pooled: DataFrame, settings: JobSettings, *, staged: bool = True
    ) -> None:
        self.settings = settings
        self._unfitted = FeatureModel(settings, feature_names(pooled), stages=())
        amount = settings.layout.amount
        clean = self._unfitted.clean
        if settings.features.deduplicate:
            validated = validate_rows(
                pooled, amount, self._ready_for_vote, file_rows=rows_per_task(pooled)
            )
            validated = replace(
                validated, usable=deduplicate_training(validated.usable)
            )
        elif staged:
            # K-means initialisation samples by partition, so another storage format would change the centroids.
            prepare = (
                clean if settings.features.n_components else self._unfitted.compact
            )
            validated = validate_rows(pooled, amount, prepare=prepare)
        else:
            validated = Screened(
                clean(filter_valid_rows(pooled, amount)),
                filter_rejected_rows(pooled, amount),
            )
        self.packed = validated.usable
        self.rejected = validated.rejected
        fit_on_training = settings.features.fit_on_training
        self._fitted_rows = F.col("is_train") if fit_on_training else F.lit(True)

    @cached_property
    def counts(self) -> ClassCounts:
        """Count the training rows per class, after any deduplication."""
        return count_classes(self.packed)

    @cached_property
    def verdicts(self) -> list[Verdict]:
        """Run feature selection to identify constant or redundant cleaned features."""
        fit_df = self.packed.filter(self._fitted_rows)
        profiles = profile_features(fit_df)
        if self.settings.features.exact_duplicates:
            decisions = select_by_equality(fit_df, profiles)
        else:
            decisions = select_by_variance(profiles)
        logger.info(
            "selection kept %d of %d features",
            len(selected_features(decisions)),
            len(decisions),
        )
        return decisions

    @property
    def z_scores(self) -> Scaler:
        """Return the scaler that standardises the selected features."""
        return fit_scaler(selected_features(self.verdicts), center=True)

    @cached_property
    def components(self) -> PrincipalComponents:
        """Compute the principal components of the selected features."""
        return fit_components(self.packed.filter(self._fitted_rows), self.z_scores)

    def fit(self, *, for_trees: bool = True) -> Features:
        """Fit all configured stages.

        Trees depend only on the order of a feature's values, so they use rounded scale factors. Set
        ``for_trees=False`` to get exact values for other uses.
        """
        return self.fit_each([self.settings], for_trees=for_trees)[0]

    def fit_each(
        self, variants: Sequence[JobSettings], *, for_trees: bool = True
    ) -> list[Features]:
        """Fit variants that differ in codebook size, sharing all upstream passes."""
        if not variants[0].features.n_components:
            return [self._fit_scales(for_trees)] * len(variants)
        projections = (
            self.components.top(variant.features.n_components) for variant in variants
        )
        fit_actions = [
            partial(self._fit_encoding, variant, projection)
            for variant, projection in zip(variants, projections, strict=True)
        ]
        return run_concurrently(
            self.packed.sparkSession, fit_actions, self.variants_at_once(variants)
        )

    def variants_at_once(self, variants: Sequence[JobSettings]) -> int:
        """Return how many codebooks, or models that use them, can be fitted concurrently.

        K-means scans its cached points in every iteration, so large fits must not evict each other.
        """
        if len(variants) == 1:
            return 1
        max_centroids = max(variant.features.n_centroids for variant in variants)
        return cache_capacity(self.packed.sparkSession, self._n_rows * max_centroids)

    def apply(self, model: FeatureModel) -> Features:
        """Build a dataset from the valid rows and a previously fitted model."""
        return Features(model, self.packed, model.stages)

    @cached_property
    def _n_rows(self) -> int:
        return self.packed.count()

    def _ready_for_vote(self, packed: DataFrame) -> DataFrame:
        """Clean and binary-encode rows for deduplication, so they compare as their raw features do."""
        layout = self.settings.layout
        repair_code = self.settings.features.repair_code
        modified_features = (
            [layout.amount, layout.code] if repair_code else [layout.amount]
        )
        return self._unfitted.compact(preserve_exact_values(packed, modified_features))

    def _fit_scales(self, for_trees: bool) -> Features:
        selected = selected_features(self.verdicts)
        zero_count = self.verdicts[-1].feature
        if self.settings.features.always_keep_zero_count and zero_count not in selected:
            selected.append(zero_count)
        scaler = fit_scaler(selected, center=False)
        if for_trees:
            scaler = scaler.rounded(SCALE_DIGITS)
        return self.apply(replace(self._unfitted, stages=[scaler]))

    def _fit_encoding(self, settings: JobSettings, projection: Projection) -> Features:
        pca_stages = [self.z_scores, projection]
        projected_df = stage_to_parquet(apply_stages(self.packed, pca_stages))
        fit_df = projected_df.filter(self._fitted_rows)
        codebook = fit_codebook(fit_df, settings.features.n_centroids, settings.seed)
        encoding_stages = [
            codebook,
            fit_scaler(profile_features(fit_df, [codebook]), center=True),
        ]
        model = replace(
            self._unfitted, settings=settings, stages=[*pca_stages, *encoding_stages]
        )
        return Features(model, projected_df, encoding_stages)
