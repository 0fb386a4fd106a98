"""Training and scoring for the opportunity win probability model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.joins import lookup
from lakeshape.operators.learning import FeatureColumns, OutcomeModel
from lakeshape.plans.crm import LOST, WON, get_latest_versions
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.sources.tables import EntitySource
from lakeshape.storage import materialize

MODEL_FEATURES = FeatureColumns(
    categories=(
        "initial_contact_category",
        "subjective_classification",
        "half_applied",
        "channel_and_half",
    ),
    numbers=("progress_in_thirds",),
)

_MODEL_NAME = "opportunity_win"


def _build_examples(tables: EntitySource) -> DataFrame:
    opportunities = get_latest_versions(
        tables.entity("opportunity"),
        "person_id",
        "createdon",
        "statecode",
        "initial_contact_category",
        "online_application_progress",
    )
    contacts = tables.entity("contact").select("person_id", "subjective_classification")
    return lookup(opportunities, contacts, "person_id").selectExpr(
        "opportunity_id",
        "createdon",
        f"CASE WHEN {WON} THEN true WHEN {LOST} THEN false END AS won",
        "initial_contact_category",
        "subjective_classification",
        "online_application_progress >= 50 AS half_applied",
        "concat_ws(':', string(half_applied <=> true), initial_contact_category) AS channel_and_half",
        "least(greatest(online_application_progress, 0), 100) * 3 / 100 AS progress_in_thirds",
    )


def _score_opportunities(
    model: OutcomeModel, examples: DataFrame, since: str
) -> DataFrame:
    scoring_df = examples.filter(F.col("createdon") >= since)
    return model.score(scoring_df, "win_probability").select(
        "opportunity_id", "won", "win_probability"
    )


def opportunity_win_model(
    spark: SparkSession, source: str, lake: str | None = None, since: str = "2016-01-01"
) -> DataFrame:
    """Train on closed opportunities created before ``since``, then score all opportunities created on or after it.

    The model is saved to the lake. Its mean squared error on the holdout set (the scored opportunities
    that are already closed) is written to the lake's ``opportunity_win`` report table.
    """
    examples = materialize(_build_examples(open_tables(spark, source)))
    target = Lake.open(spark, lake)
    training_df = examples.filter((F.col("createdon") < since) & F.isnotnull("won"))
    model = OutcomeModel.train(
        MODEL_FEATURES, training_df, F.col("won"), target.path("models", _MODEL_NAME)
    )
    scores = _score_opportunities(model, examples, since)
    metrics = scores.selectExpr(
        "count(won) AS held_out",
        "avg(power(win_probability - int(won), 2)) AS mean_squared_error",
    )
    target.tables("reports").replace_table(_MODEL_NAME, metrics)
    return scores


def score_opportunities(
    spark: SparkSession, source: str, lake: str | None = None, since: str = "2016-01-01"
) -> DataFrame:
    """Score opportunities created on or after ``since`` with the lake's saved model, without retraining."""
    model = OutcomeModel.load(
        MODEL_FEATURES, Lake.open(spark, lake).path("models", _MODEL_NAME)
    )
    return _score_opportunities(
        model, _build_examples(open_tables(spark, source)), since
    )
