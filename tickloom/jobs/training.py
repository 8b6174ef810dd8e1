"""Jobs that train a model on valid ticks, save it, and return results from the saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tickloom.models import autoregression, direction, regimes
from tickloom.operators.bars import closing_bars
from tickloom.operators.features import log_returns
from tickloom.sources.scratch import materialise
from tickloom.sources.tables import replace_table


def train_autoregression(
    ticks: DataFrame, model_table: str, lags: int = autoregression.LAGS
) -> DataFrame:
    """Fit and save the pooled log-return model for use with ``score_autoregression``."""
    returns = log_returns(closing_bars(ticks))
    return replace_table(autoregression.fit_autoregression(returns, lags), model_table)


def train_regimes(
    ticks: DataFrame, centroid_table: str, num_regimes: int = regimes.REGIMES
) -> DataFrame:
    """Fit and save regime centroids, then label each complete window using the saved centroids."""
    features = materialise(regimes.compute_regime_features(closing_bars(ticks)))
    return regimes.label_regimes(
        features,
        replace_table(regimes.fit_regimes(features, num_regimes), centroid_table),
    )


def train_direction(
    ticks: DataFrame,
    model_path: str,
    training_percent: int = direction.TRAINING_PERCENT,
) -> DataFrame:
    """Train on a chronological split and score the test set with the saved and reloaded model.

    ``model_path`` must not exist yet, to avoid overwriting a model that may be in use. If there are
    no examples, no model is saved and the result is empty.
    """
    examples = materialise(direction.build_direction_examples(ticks))
    train_df, test_df = direction.split_by_time(examples, training_percent)
    if train_df.isEmpty():
        return direction.classify(test_df, None)
    direction.train_classifier(train_df).save(model_path)
    return direction.classify(test_df, PipelineModel.load(model_path))
