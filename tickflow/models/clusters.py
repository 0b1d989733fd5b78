"""Groups of symbols that are quoted about as often and move about as much."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.models.storage import PersistenceMixin
from tickflow.operators.order_statistics import exact_medians, with_global_rank
from tickflow.operators.returns import compute_tick_returns
from tickflow.session import materialize
from tickflow.sources.folders import Folder

MIN_TICKS = 20

# Keeps the logarithm finite for a symbol that does not move.
_MOVE_EPSILON = 0.000001
# In standard deviations: training stops when no centre moves further than this.
_CONVERGENCE_TOLERANCE = 0.001


def _features() -> list[Column]:
    return [F.log("tick_count"), F.log(F.col("median_move") + _MOVE_EPSILON)]


@dataclass(frozen=True)
class ClusterModel(PersistenceMixin):
    """The centres, in standardised features, and the means and deviations that standardise them.

    `rounds` tells how long training took, and `converged` whether the centres had settled by then.
    """

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]
    rounds: int = 0
    converged: bool = False

    @classmethod
    def train(
        cls, activity: DataFrame, clusters: int, max_rounds: int | None = None
    ) -> "ClusterModel":
        """Run k-means on rows of `symbol_activity`, starting from equal groups in order of `median_move`.

        MLlib's k-means starts from random centres. This start makes the result the same on every cluster, and
        never worse than that simple grouping. Training goes on until the centres settle, or for `max_rounds`.
        """
        spreads = [
            F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
            for value in _features()
        ]
        symbols, means, deviations = activity.agg(
            F.count(F.lit(1)),
            F.array(*(F.zeroifnull(F.avg(value)) for value in _features())),
            F.array(*spreads),
        ).first()
        model = cls(means, deviations, [[0.0] * len(means)] * clusters)
        ranked = with_global_rank(activity, ["median_move", "symbol"], "rank")
        model = model._recentred(
            ranked, _ntile_bucket(F.col("rank"), symbols, clusters)
        )
        while not model.converged and model.rounds != max_rounds:
            moved = model._recentred(activity, model.predict())
            settled = (
                max(map(math.dist, model.centres, moved.centres))
                <= _CONVERGENCE_TOLERANCE
            )
            model = replace(moved, rounds=model.rounds + 1, converged=settled)
        return model

    def predict(self) -> Column:
        """The number of the centre nearest to a row's `tick_count` and `median_move`."""
        distances = self._distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _point(self) -> list[Column]:
        scaling = zip(_features(), self.means, self.deviations, strict=True)
        return [
            (value - mean) / deviation if deviation else F.lit(0.0)
            for value, mean, deviation in scaling
        ]

    def _distances(self) -> Column:
        point = self._point()
        return F.transform(
            F.lit(self.centres),
            lambda centre: F.hypot(point[0] - centre[0], point[1] - centre[1]),
        )

    def _recentred(self, activity: DataFrame, cluster: Column) -> "ClusterModel":
        """Move each centre to the mean of its rows. A centre without rows goes to the row served worst."""
        means = dict(
            activity.groupBy(cluster)
            .agg(F.array(*(F.avg(value) for value in self._point())))
            .collect()
        )
        unused = [number for number in range(len(self.centres)) if number not in means]
        if means and unused:
            means[unused[0]] = replace(
                self, centres=list(means.values())
            )._farthest_point(activity)
        return replace(
            self,
            centres=[
                means.get(number, centre) for number, centre in enumerate(self.centres)
            ],
        )

    def _farthest_point(self, activity: DataFrame) -> list[float]:
        ranked = F.struct(
            F.array_min(self._distances()), F.array(*self._point()).alias("point")
        )
        return activity.agg(F.max(ranked)["point"]).first()[0]


def _ntile_bucket(rank: Column, rows: int, groups: int) -> Column:
    """The number of a rank's group when `rows` are cut into near-equal groups, the larger ones first."""
    size, larger = divmod(rows, groups)
    starts = [group * size + min(group, larger) for group in range(groups)]
    return sum((rank >= start).cast("int") for start in starts) - 1


def symbol_activity(fact: DataFrame) -> DataFrame:
    """Per symbol with at least `MIN_TICKS` ticks: their number, and the median size of their log returns."""
    moves = materialize(
        compute_tick_returns(fact).select("symbol", F.abs("log_return").alias("move")),
        "moves",
    )
    counts = (
        moves.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("tick_count"))
        .filter(F.col("tick_count") >= MIN_TICKS)
    )
    return counts.join(
        exact_medians(moves, ["symbol"], "move", "median_move"), "symbol"
    )


def cluster_symbols(
    fact: DataFrame, folder: Folder, clusters: int = 4, max_rounds: int | None = None
) -> DataFrame:
    """The rows of `symbol_activity` with their `cluster_id`. The model is stored in `folder`."""
    activity = materialize(symbol_activity(fact), "symbol-activity")
    model = ClusterModel.train(activity, clusters, max_rounds)
    model.save(folder)
    return activity.withColumn("cluster_id", model.predict())
