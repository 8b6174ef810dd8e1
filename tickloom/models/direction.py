"""A classifier for the direction of a symbol's next close, based on recent bars and order flow."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp
from tickloom.functions.times import bar_index
from tickloom.operators.bars import aggregate_per_bar, trade_order
from tickloom.operators.ranking import exact_quantiles
from tickloom.operators.scans import with_bounded_windows, lag_periods

TRAINING_PERCENT = 80
FEATURES = [
    "direction",
    "move",
    "earlier_direction",
    "place_in_range",
    "last_side",
    "flow",
    "volume_flow",
    "earlier_flow",
]
# Clamp probabilities this far from 0 and 1, since a finite sample cannot justify certainty.
_EPSILON = 1e-9


def build_direction_examples(ticks: DataFrame) -> DataFrame:
    """Build per-bar features and the ``went_up`` label.

    A bar is kept only if both adjacent bars exist and the next close differs from its own.
    Features use only the current and earlier bars, which avoids look-ahead bias. They are invariant
    to the symbol's price and volume scale, so one model can be shared across symbols.
    """
    side = F.when(F.col("is_buyer_maker"), -1.0).otherwise(1.0)
    size = F.abs("quantity")
    last_trade = F.max(trade_order().withField("side", side))
    range_position = F.try_divide(
        last_trade.price - F.min("price"), F.max("price") - F.min("price")
    )
    bars = aggregate_per_bar(
        ticks,
        1,
        last_trade.price.alias("close"),
        last_trade.side.alias("last_side"),
        (2 * range_position - 1).alias("place_in_range"),
        F.avg(side).alias("flow"),
        F.try_divide(F.sum(side * size), F.sum(size)).alias("volume_flow"),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        prev_close = lag_periods("close", 1, window)
        return {
            "next_close": lag_periods("close", -1, window),
            "direction": F.signum(F.col("close") - prev_close),
            # Log return in basis points, asinh-scaled so that outliers do not dominate the fit.
            "move": F.asinh(1e4 * (F.log("close") - F.log(prev_close))),
            "earlier_direction": F.signum(prev_close - lag_periods("close", 2, window)),
            "earlier_flow": lag_periods("flow", 1, window),
        }

    return (
        with_bounded_windows(
            bars.filter(F.col("close") > 0), build_window_columns, behind=2, ahead=1
        )
        .filter(
            F.col("direction").isNotNull() & (F.col("next_close") != F.col("close"))
        )
        .withColumn("went_up", F.col("next_close") > F.col("close"))
        .select("symbol", "event_ts", "went_up", *FEATURES)
        .fillna(0.0, FEATURES)
    )


def split_by_time(
    examples: DataFrame, training_percent: int = TRAINING_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets after the first second that reaches ``training_percent``."""
    seconds = examples.select(bar_index().alias("second"))
    cutoff = exact_quantiles(seconds, [], "second", [training_percent]).first()
    is_training = bar_index() <= cutoff.value if cutoff else F.lit(True)
    return examples.filter(is_training), examples.filter(~is_training)


def train_classifier(examples: DataFrame, max_iterations: int = 200) -> PipelineModel:
    """Fit a lightly regularised logistic regression, raising if it does not converge."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=max_iterations, tol=1e-4
        ),
    ]
    labelled = examples.withColumn("label", F.col("went_up").cast("double"))
    model = Pipeline(stages=stages).fit(labelled)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the classifier has not converged after {max_iterations} iterations"
        )
    return model


def classify(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict ``p_up``, the probability of a price increase. Use 0.5 if ``model`` is None."""
    p_up = F.lit(0.5)
    if model is not None:
        examples = model.transform(examples)
        p_up = clamp(vector_to_array(F.col("probability"))[1], _EPSILON, 1 - _EPSILON)
    return examples.select(
        "symbol", F.col("event_ts").alias("bar_ts"), "went_up", p_up.alias("p_up")
    )
