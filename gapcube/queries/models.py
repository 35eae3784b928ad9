"""Statistical and ML models of coverage. All except the forecast are fitted on the latest published snapshot."""

from pyspark.sql import DataFrame, SparkSession

from gapcube.fills import ids_of
from gapcube.model import CITIZENSHIP, PROJECT
from gapcube.models.birth_year import predict_birth_years
from gapcube.models.clusters import citizenship_profiles, cluster_profiles
from gapcube.models.forecast import linear_forecast
from gapcube.models.odds import adjusted_odds_ratios
from gapcube.models.presence import predict_article_probabilities
from gapcube.models.recommend import recommend, with_holdout_link
from gapcube.operators.cube import count_people
from gapcube.operators.people import build_profiles
from gapcube.sources.tables import TableFolder

LARGEST_PROJECT = "velanwiki"

# One in every N people is held out of training for evaluation. Held-out people are still scored.
HOLDOUT_ONE_IN = 5


def forecast_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend per project and gender, and forecast the count and share one year after the latest snapshot."""
    tables = TableFolder(spark, data_dir)
    series = tables.series()
    return linear_forecast(count_people(tables.at(ids_of(series)), PROJECT), series)


def adjusted_gender_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutually adjusted odds ratios of having any article by gender, birth century and citizenship."""
    return adjusted_odds_ratios(
        build_profiles(TableFolder(spark, data_dir).latest(), [CITIZENSHIP])
    )


def predict_article_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of having an article in the largest project."""
    return predict_article_probabilities(
        build_profiles(TableFolder(spark, data_dir).latest()),
        LARGEST_PROJECT,
        _holdout_condition("qid"),
    )


def recommend_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional projects for each person with an article, flagging matches to a held-out link."""
    sitelinks_df = TableFolder(spark, data_dir).latest().read("human_sitelink")
    return recommend(
        with_holdout_link(sitelinks_df, _holdout_condition("human_id")), places=5
    )


def impute_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's year of birth so that people without one can be assigned to an era."""
    return predict_birth_years(
        build_profiles(TableFolder(spark, data_dir).latest(), [PROJECT]),
        _holdout_condition("qid"),
    )


def cluster_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects with at least ten people of known citizenship into eight clusters by citizenship profile."""
    latest = TableFolder(spark, data_dir).latest()
    profiles_df = citizenship_profiles(
        latest.read("human_sitelink"), latest.read("human_country"), min_people=10
    )
    return cluster_profiles(profiles_df, clusters=8)


def _holdout_condition(id_column: str) -> str:
    return f"{id_column} % {HOLDOUT_ONE_IN} = 0"
