"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighboring community with the highest gain until modularity stops improving.
Communities are then contracted into the nodes of a smaller graph, and the process repeats until
convergence. A final refinement phase runs on the original nodes.

Graphs are symmetric edge lists with ``source, target, weight`` columns.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.plans.graphs import relabel_nodes
from tillscope.plans.lineage import ScratchTables, materialize

# Fraction of nodes allowed to move per pass. If all moved at once, two neighbors could swap
# communities indefinitely. The fraction is halved after a pass with insufficient gain.
MOVE_FRACTION = 0.7
MAX_IDLE_PASSES = 2


def _singleton_communities(edges: DataFrame) -> DataFrame:
    """Assign each node to its own community and compute its ``strength`` (weighted degree)."""
    return (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("label", F.col("node"))
    )


def _score_moves(edges: DataFrame, labels: DataFrame, total: float) -> DataFrame:
    """Add each node's current ``gain``, its ``best`` community and the ``best_gain`` there."""
    label = F.col("label")
    strength = F.col("strength")
    with_volume = labels.withColumn(
        "volume", F.sum(strength).over(Window.partitionBy(label))
    )

    # A zero-weight self-loop ensures that a node's current community is always a candidate.
    self_loops = labels.select("node", "node", F.lit(0)).toDF(*edges.columns)
    candidate_weights = (
        edges.filter(F.col("source") != F.col("target"))
        .unionByName(self_loops)
        .join(
            with_volume.select(F.col("node").alias("target"), label, "volume"), "target"
        )
        .groupBy(F.col("source").alias("node"), label.alias("candidate"), "volume")
        .agg(F.sum("weight").alias("link"))
    )
    is_current = F.col("candidate") == label
    gain = F.col("link") - strength / total * (
        F.col("volume") - is_current.cast("int") * strength
    )
    return (
        candidate_weights.join(labels, "node")
        .groupBy("node", strength, label)
        .agg(
            F.max_by(
                "candidate", F.struct(gain, is_current, F.bitwise_not("candidate"))
            ).alias("best"),
            F.max(gain).alias("best_gain"),
            F.max(F.when(is_current, gain)).alias("gain"),
        )
    )


class _CommunitySearch:
    """The Louvain local moving phase. Gains are modularity scaled by the total edge weight."""

    def __init__(self, scratch: ScratchTables, total: float, least_gain: float):
        self.scratch = scratch
        self.total = total
        self.least_gain = least_gain
        self.seeds = itertools.count()

    def _appraise(
        self, graph: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, float, float]:
        state = self.scratch.table(_score_moves(graph, labels, self.total))
        return state, *state.agg(F.sum("gain"), F.sum("best_gain")).head()

    def settle(self, graph: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
        """Move nodes until convergence. Return the best labels found and their total gain."""
        state, quality, potential_quality = self._appraise(graph, labels)
        initial_quality, idle_passes = quality, 0
        while (
            2 * (potential_quality - quality) > self.least_gain
            and idle_passes < MAX_IDLE_PASSES
        ):
            random_value = F.xxhash64(F.lit(next(self.seeds)), "node") / 2.0**64 + 0.5
            label = F.when(
                random_value < MOVE_FRACTION / 2**idle_passes, F.col("best")
            ).otherwise(F.col("label"))
            proposal = self._appraise(
                graph, state.select("node", "strength", label.alias("label"))
            )
            idle_passes = (
                0 if proposal[1] - quality > self.least_gain else idle_passes + 1
            )
            if proposal[1] > quality:
                self.scratch.release(state)
                state, quality, potential_quality = proposal
            else:
                self.scratch.release(proposal[0])
        return state, quality - initial_quality


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 2e-4
) -> DataFrame:
    """Assign each ``node`` a community ``label``. Higher ``resolution`` gives smaller communities.

    The search stops when neither moving nodes nor merging communities improves modularity by
    more than ``tolerance``.
    """
    total_weight = edges.agg(F.sum("weight")).head()[0]
    if not total_weight:
        return _singleton_communities(edges).select("node", "label")
    with ScratchTables() as scratch:
        search = _CommunitySearch(
            scratch, total_weight / resolution, total_weight * tolerance
        )
        graph, assignments = edges, scratch.table(_singleton_communities(edges))
        labels, gain = search.settle(graph, assignments)
        while gain > search.least_gain:
            assignments = scratch.replace(
                assignments, relabel_nodes(assignments, "label", labels)
            )
            contracted = relabel_nodes(
                relabel_nodes(graph, "source", labels), "target", labels
            )
            contracted = contracted.groupBy("source", "target").agg(
                F.sum("weight").alias("weight")
            )
            graph = scratch.replace(graph, contracted)
            scratch.release(labels)
            labels, gain = search.settle(graph, _singleton_communities(graph))
        return materialize(search.settle(edges, assignments)[0].select("node", "label"))
