"""Batch scoring pipeline for all modelled products: features, model training, scores and recommendations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import VerificationError, run_concurrently, union_all
from custometry.operators.holdings import get_holdings_as_of
from custometry.operators.validation import SCORE_COL
from custometry.plans import inputs, models
from custometry.plans.defaults import LATEST_FREEZE_DATE, MODELLED_FAMILIES
from custometry.plans.features import propensity_feature_table
from custometry.plans.recommendations import next_best_product
from custometry.sources.extract import Extract
from custometry.sources.publishing import (
    Publication,
    get_latest_publication,
    publish_tables,
)
from custometry.sources.storage import resolve_output_dir

STAGES = ("features", "models", "scores", "recommendations")
_OFFER_COLUMNS = ["entity_id", "product_family"]


class _ScoringPipeline:
    """Pipeline stages for one freeze date. Stages share data only through the outputs they write to `folder`."""

    def __init__(
        self, extract: Extract, folder: str, freeze_date: date, families: Sequence[str]
    ):
        self.spark = extract.spark
        self.extract = extract
        self.folder = folder
        self.freeze_date = freeze_date
        self.families = families
        self.offer_folder = f"{folder}/recommendations/{freeze_date}"

    def _snapshot(self, family: str) -> DataFrame:
        stored_features = inputs.load_features(
            self.extract, family, self.freeze_date, self.folder
        )
        return models.with_model_factors(stored_features).withColumn(
            "product_family", F.lit(family)
        )

    def _model_folder(self, family: str) -> str:
        return f"{self.folder}/models/{family}/{self.freeze_date}"

    def _holdings(self) -> DataFrame:
        return get_holdings_as_of(self.extract["crm_contracts"], self.freeze_date).toDF(
            *_OFFER_COLUMNS
        )

    def features(self) -> None:
        def write_features(family: str) -> None:
            options = {
                "freeze_date": self.freeze_date,
                "product_family": family,
                "out_dir": self.folder,
            }
            propensity_feature_table(self.spark, self.extract.data_dir, **options)

        run_concurrently(self.spark, write_features, self.families)

    def models(self) -> None:
        def fit_and_publish(family: str) -> None:
            model = models.fit_full_model(self._snapshot(family))
            models.publish_model(
                self.spark,
                self._model_folder(family),
                model,
                {},
                caution=models.RANKING_ONLY_NOTE,
            )

        run_concurrently(self.spark, fit_and_publish, self.families)

    def scores(self) -> None:
        def score_family(family: str) -> DataFrame:
            probability = models.load_published_model(
                self.spark, self._model_folder(family)
            ).probability()
            return self._snapshot(family).select(
                *_OFFER_COLUMNS, "freeze_date", probability.alias(SCORE_COL)
            )

        snapshot_keys = [f"{family}_{self.freeze_date}" for family in self.families]
        scores = union_all(run_concurrently(self.spark, score_family, self.families))
        inputs.get_score_table(self.spark, self.folder).replace(scores, snapshot_keys)

    def recommendations(self) -> None:
        def verify_not_owned(publication: Publication) -> None:
            if (
                not _read_offers(publication)
                .join(self._holdings(), _OFFER_COLUMNS)
                .isEmpty()
            ):
                raise VerificationError(
                    "Some recommendations name a product that is already owned."
                )

        options = {"freeze_date": self.freeze_date, "scores_dir": self.folder}
        offers = next_best_product(self.spark, self.extract.data_dir, **options)
        publish_tables({"recommendations": offers}, self.offer_folder, verify_not_owned)

    def overview(self) -> DataFrame:
        labels = union_all(
            self._snapshot(family).select(*_OFFER_COLUMNS, "is_converted")
            for family in self.families
        )
        scores = inputs.scores(self.extract, self.folder).filter(
            F.col("freeze_date") == self.freeze_date
        )
        offers = _read_offers(get_latest_publication(self.spark, self.offer_folder))
        return (
            labels.join(scores.drop("freeze_date"), _OFFER_COLUMNS, "left")
            .join(
                self._holdings().withColumn("is_owned", F.lit(True)),
                _OFFER_COLUMNS,
                "left",
            )
            .join(
                offers.withColumn("is_recommended", F.lit(True)), _OFFER_COLUMNS, "left"
            )
            .fillna(False)
        )


def _read_offers(publication: Publication) -> DataFrame:
    return (
        publication.read("recommendations")
        .select("customer_id", "next_best_product")
        .toDF(*_OFFER_COLUMNS)
    )


def portfolio_scoring_run(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = LATEST_FREEZE_DATE,
    families: Sequence[str] = MODELLED_FAMILIES,
    stages: Sequence[str] = STAGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build features, fit a model per product family, and write scores and each account's next best product.

    After a full run, any of the `stages` can be rerun on its own in the same `out_dir` and overwrites
    only its own output. Pass that directory as `scores_dir` to other jobs to use these scores instead
    of the legacy model's. Returns the stored score per entity and family, with flags for whether the
    product is owned and recommended.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"There is no stage {', '.join(sorted(unknown_stages))}; the stages are {', '.join(STAGES)}."
        )
    pipeline = _ScoringPipeline(
        Extract(spark, data_dir),
        resolve_output_dir(spark, out_dir, "").rstrip("/"),
        freeze_date,
        families,
    )
    for name, run_stage in zip(
        STAGES,
        (pipeline.features, pipeline.models, pipeline.scores, pipeline.recommendations),
    ):
        if name in stages:
            run_stage()
    return pipeline.overview()
