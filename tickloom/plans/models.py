"""Queries that fit models to the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import training
from tickloom.models.autoregression import fit_autoregression, score_autoregression
from tickloom.models.garch import fit_garch
from tickloom.plans.inputs import DataFolder
from tickloom.sources.scratch import materialise, create_scratch_folder


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an AR(5) model of one-second returns, pooled across symbols."""
    trades = DataFolder(spark, data_dir).trades()
    return training.train_autoregression(
        trades, create_scratch_folder(spark, "autoregression")
    )


def autoregression_fit_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pooled AR(5) model's fit per symbol against a no-change baseline."""
    returns = materialise(DataFolder(spark, data_dir).returns())
    return score_autoregression(returns, fit_autoregression(returns))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual direction of the next close for the last 20% of examples."""
    trades = DataFolder(spark, data_dir).trades()
    return training.train_direction(
        trades, f"{create_scratch_folder(spark, 'direction')}/model"
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete window to one of three market regimes."""
    trades = DataFolder(spark, data_dir).trades()
    return training.train_regimes(trades, create_scratch_folder(spark, "regimes"))


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's GARCH(1,1) parameters and one-second-ahead volatility forecast."""
    return fit_garch(DataFolder(spark, data_dir).returns())
