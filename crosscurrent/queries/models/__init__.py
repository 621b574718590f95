"""Trends, forecasts, peer groups and seasonal patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscurrent.models import forecast, likelihood, seasonality, trends
from crosscurrent.models.adjustment import seasonally_adjust
from crosscurrent.models.adoption import adoption_curves
from crosscurrent.models.clusters import cluster_profiles
from crosscurrent.models.panel import fit_substitution_model
from crosscurrent.models.peers import nearest_peers
from crosscurrent.models.profiles import share_profiles
from crosscurrent.sources.inputs import load
from crosscurrent.sources.scratch import checkpoint, new_scratch_path
from crosscurrent.sources.tables import publish


def _load_payments(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "payments")


def cheque_decline_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the annual rate of decline and half-life of each entity's cheque use."""
    return trends.decline(_load_payments(spark, folder))


def crossover_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project when mobile value will exceed cheque value for entities with no crossover yet."""
    return trends.crossover_projection(_load_payments(spark, folder))


def trend_break(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date and magnitude of the largest level shift in each entity's cheque volume."""
    return trends.sharpest_step(_load_payments(spark, folder))


def adoption_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each entity's mobile adoption curve and return its saturation level, growth rate and midpoint."""
    return adoption_curves(_load_payments(spark, folder)).drop("converged")


def substitution_panel_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a panel regression of cheque volume on mobile volume, controlling for entity size and monthly shocks."""
    return fit_substitution_model(_load_payments(spark, folder))


def volume_forecast(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Forecast monthly volumes for a held-out year and publish the model and baseline errors."""
    forecasts = forecast.forecast_volumes(_load_payments(spark, folder), year)
    publish(
        forecast.forecast_errors(forecasts),
        f"{new_scratch_path(spark, 'forecast')}/forecast_errors",
    )
    return forecasts


def similar_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find each entity's five nearest neighbours by mobile adoption profile, for benchmarking."""
    return nearest_peers(share_profiles(_load_payments(spark, folder)))


def transition_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign entities to four clusters by mobile adoption profile and publish the cluster centres and sizes."""
    clustering = cluster_profiles(share_profiles(_load_payments(spark, folder)))
    publish(
        clustering.centres, f"{new_scratch_path(spark, 'clusters')}/cluster_centres"
    )
    return clustering.members


def crossover_likelihood(
    spark: SparkSession, folder: str, last_training_year: int = 2021
) -> DataFrame:
    """Train and save a model on earlier years, then predict the probability of a first crossover within a year."""
    labelled_df = checkpoint(
        likelihood.yearly_cases(_load_payments(spark, folder)).dropna(subset="crossed")
    )
    model = likelihood.train(labelled_df.filter(F.col("yr") <= last_training_year))
    model.save(f"{new_scratch_path(spark, 'likelihood')}/model")
    return likelihood.score(model, labelled_df.filter(F.col("yr") > last_training_year))


def seasonal_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' monthly seasonal factors, used to compare individual months and partial years."""
    return seasonality.seasonal_factors(load(spark, folder, "observations_long"))


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonally adjust every series and publish it with its trend, outliers and level shifts."""
    adjusted_df = seasonally_adjust(load(spark, folder, "observations_long"))
    return publish(
        adjusted_df, f"{new_scratch_path(spark, 'seasonal')}/seasonally_adjusted"
    )
