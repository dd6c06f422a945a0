"""Feature engineering on readout histories, as a pipeline stage that is saved with the model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from assetlife.fleets import Fleet, Histogram
from assetlife.learning.params import Persistable, declare_param
from assetlife.operators.columns import sensor_columns, trend_columns
from assetlife.operators.filling import (
    forward_fill,
    prune_for_forward_fill,
    sensor_means,
)
from assetlife.operators.frames import require_columns
from assetlife.operators.histograms import add_histogram_centers
from assetlife.operators.trends import (
    DEFAULT_WINDOW,
    add_trends,
    latest_trends,
    trend_depth,
)
from assetlife.workspace import materialize


@dataclass(frozen=True)
class FeatureRecipe:
    """Configuration of the features to derive from an asset's history.

    Attributes:
        trends: Whether to add trend and histogram center features.
        sensors: The columns to compute trends for. Defaults to the fleet's trend columns.
        window: The trend window size, in readouts.
        forward_fill: Whether to forward-fill missing values first, falling back to the training mean.
    """

    trends: bool = True
    sensors: Sequence[str] | None = None
    window: int = DEFAULT_WINDOW
    forward_fill: bool = False

    def fit(self, readouts: DataFrame, fleet: Fleet) -> HistoryFeatures:
        """Resolve the columns and compute the fill values from the training readouts."""
        fill_cols = sensor_columns(readouts, fleet) if self.forward_fill else []
        means = sensor_means(readouts, fill_cols) if fill_cols else {}
        return HistoryFeatures(
            keys=[fleet.asset, *fleet.order],
            sensors=trend_columns(readouts, fleet, self.sensors) if self.trends else [],
            histograms=list(map(astuple, fleet.histograms)) if self.trends else [],
            window=self.window,
            fills={name: means.get(name) for name in fill_cols},
        )


class HistoryFeatures(Transformer, Persistable):
    """A fitted recipe that returns the latest readout for each asset, with derived features."""

    keys = declare_param("keys", "the asset, time and tiebreak columns")
    sensors = declare_param("sensors", "the columns that get trends")
    histograms = declare_param(
        "histograms", "the prefix and bucket count of each histogram"
    )
    window = declare_param("window", "the readouts that a trend covers")
    fills = declare_param(
        "fills", "the columns that are filled forward, and their first value"
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def every_readout(self, readouts: DataFrame) -> DataFrame:
        """Return all readouts, each with point-in-time features computed as of that readout."""
        return self._derive(readouts, add_trends)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if fill_cols := list(self.getOrDefault(self.fills)):
            num_readouts = trend_depth(self.getOrDefault(self.window)) + 1
            dataset = materialize(
                prune_for_forward_fill(dataset, self._fleet(), fill_cols, num_readouts)
            )
        return self._derive(dataset, latest_trends)

    def _derive(
        self, readouts: DataFrame, trend_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        fleet = self._fleet()
        sensors, window, fill_values = map(
            self.getOrDefault, (self.sensors, self.window, self.fills)
        )
        require_columns(readouts, [*sensors, *fill_values])
        if fill_values:
            readouts = forward_fill(readouts, fleet, list(fill_values), fill_values)
        trends_df = trend_fn(readouts, fleet, sensors, window)
        return add_histogram_centers(trends_df, *fleet.histograms)

    def _fleet(self) -> Fleet:
        asset_col, time_col, *tiebreak_cols = self.getOrDefault(self.keys)
        histograms = tuple(
            Histogram(*entry) for entry in self.getOrDefault(self.histograms)
        )
        return Fleet(
            "fitted", asset_col, time_col, tuple(tiebreak_cols), histograms=histograms
        )


def split_recipe(model: PipelineModel) -> tuple[HistoryFeatures | None, PipelineModel]:
    """Split a model into its fitted recipe, if any, and its remaining stages.

    Side tables are joined between the two.
    """
    first, *rest = model.stages
    return (
        (first, PipelineModel(rest))
        if isinstance(first, HistoryFeatures)
        else (None, model)
    )
