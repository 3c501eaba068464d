"""PageRank of artists, with links weighted by the number of shared tracks.

The unnormalised scores are the ``mass`` that solves ``mass = 1 + damping * inflow(mass)``, where
every artist distributes its mass to its partners in proportion to link weight. An isolated artist has mass 1.

Because the graph is undirected, the transition matrix has real eigenvalues. This allows Chebyshev acceleration
(Golub and Varga, 1961), which needs about a quarter of the steps of plain power iteration.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.numbers import to_sql_double
from trackmill.operators.network.casts import (
    SHUFFLE_HASH_HINT,
    MAX_SMALL_CAST_SIZE,
    ArtistNetwork,
    count_links,
    small_cast_pairs,
)
from trackmill.operators.skew import HotKeys, materialize_sizes
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

DAMPING = 0.85
TOLERANCE = 1e-3

STEPS_PER_CHECKPOINT = 4
MAX_CHECKPOINTS = 100
# Fraction of the tolerance reserved for residuals proportional to an artist's strength.
HUB_SHARE = 0.25


class Transitions(NamedTuple):
    """A sparse transition matrix: rows of ``id``, ``target`` and the ``share`` of the id's mass sent to the target.

    Every artist has a self-loop that holds its ``strength`` and carries its state forward. Each step
    therefore reads the state only once, and several steps can be chained in one query plan.
    """

    table: DataFrame
    hot_ids: HotKeys


def artist_pagerank(
    network: ArtistNetwork, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each artist's ``n_links`` and PageRank ``score``. Scores sum to 1.

    Iteration stops once the residuals bound the relative error of every score
    by ``tolerance``, however small the score is.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    artists = network.artists
    (totals,) = artists.selectExpr(
        "count(*) n", "count_if(strength > 0) n_linked", "sum(strength) strength"
    ).collect()
    # Total mass propagated among linked artists. The initial state has exactly this much, and each step conserves it.
    propagated_mass = totals["n_linked"] * damping / (1 - damping)
    linked_artists = artists.filter(F.col("strength") > 0)
    initial_mass = 1 + propagated_mass * F.col("strength") / totals["strength"]
    state = linked_artists.select(
        "id", initial_mass.alias("mass"), initial_mass.alias("previous")
    )
    final_state = _iterate_until_converged(
        state, _build_transition_stages(network, linked_artists), damping, tolerance
    )
    return (
        artists.join(final_state, "id", "left")
        .join(count_links(network), "artist", "left")
        .select(
            "artist",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (F.coalesce("mass", F.lit(1.0)) / (totals["n"] + propagated_mass)).alias(
                "score"
            ),
        )
    )


def _build_transition_stages(
    network: ArtistNetwork, linked_artists: DataFrame
) -> list[Transitions]:
    """Build the transition matrices that are applied in sequence during one step.

    Members of a small cast exchange mass directly. Members of a large cast send mass to a virtual node with a
    negative id (``pool``) in the first stage, and receive mass from it in the last.
    """
    senders = linked_artists.select(
        "artist", "id", (1 / F.col("strength")).alias("share")
    )
    credits = network.hot_artists.join(
        network.credits, senders, "cast_id", hint=SHUFFLE_HASH_HINT
    )
    credits = materialize(credits.drop("artist", "track_id"))
    direct_links = small_cast_pairs(credits, member="id").withColumnRenamed(
        "partner", "target"
    )
    self_loops = linked_artists.selectExpr(
        "id", "id AS target", "0D AS share", "strength"
    )
    if network.largest_cast <= MAX_SMALL_CAST_SIZE:
        stages = [_materialize_transitions(direct_links, self_loops)]
        release_scratch_tables(credits)
        return stages

    members = credits.filter(F.col("cast_size") > MAX_SMALL_CAST_SIZE).withColumn(
        "pool", -1 - F.col("cast_id")
    )
    to_pool = members.selectExpr("id", "pool AS target", "share")
    from_pool = members.selectExpr("pool AS id", "id AS target", "1D AS share")
    # An artist is not its own partner, so subtract its own contribution to the pool.
    self_correction = members.selectExpr("id", "id AS target", "-share AS share")
    stages = [
        _materialize_transitions(to_pool, self_loops.withColumn("share", F.lit(1.0))),
        _materialize_transitions(direct_links, self_loops, from_pool, self_correction),
    ]
    release_scratch_tables(credits)
    return stages


def _materialize_transitions(*dfs: DataFrame) -> Transitions:
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    table = materialize(
        combined.groupBy("id", "target").agg(
            *(F.sum(name).alias(name) for name in ("share", "strength"))
        )
    )
    sizes = materialize_sizes(table.groupBy("id").count(), "id", "count")
    release_scratch_tables(sizes.table)
    return Transitions(table, sizes.hot)


def _propagate_mass(state: DataFrame, transitions: Transitions) -> DataFrame:
    """Compute each target's ``inflow``, keeping its own ``mass`` and ``previous`` mass."""
    return (
        transitions.hot_ids.join(
            transitions.table,
            state.drop("strength"),
            spread_by="target",
            hint=SHUFFLE_HASH_HINT,
        )
        .groupBy("target")
        .agg(
            F.expr("sum(share * mass) AS inflow"),
            F.expr("max(IF(id = target, mass, NULL)) AS mass"),
            F.expr("max(IF(id = target, previous, NULL)) AS previous"),
            F.expr("max(strength) AS strength"),
        )
        .withColumnRenamed("target", "id")
    )


def _chebyshev_step(
    state: DataFrame, stages: Sequence[Transitions], damping: float, weight: float
) -> DataFrame:
    """Run one accelerated step. ``balanced`` is the plain update, and ``residual`` its distance from the input mass."""
    for transitions in stages[:-1]:
        state = _propagate_mass(state, transitions).selectExpr(
            "id", "inflow AS mass", "previous"
        )
    update_expr = f"(1 + {to_sql_double(damping)} * inflow)"
    return _propagate_mass(state, stages[-1]).selectExpr(
        "id",
        f"previous + {to_sql_double(weight)} * ({update_expr} - previous) AS mass",
        "mass AS previous",
        f"{update_expr} AS balanced",
        f"abs({update_expr} - mass) AS residual",
        "strength",
    )


def _iterate_until_converged(
    state: DataFrame, stages: Sequence[Transitions], damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the relative error of every mass is at most ``tolerance``.

    Residuals of at most ``a + (1 - damping) * slack * strength`` imply errors of at most
    ``a * mass + slack * strength``, because the strength vector is stationary under the transition matrix. Without
    slack a hub would need the same absolute precision as the smallest artist, which takes more steps on larger networks.
    """
    weights, slack = _chebyshev_weights(damping), 0.0
    for _ in range(MAX_CHECKPOINTS):
        previous_state = state
        for weight in islice(weights, STEPS_PER_CHECKPOINT):
            state = _chebyshev_step(state, stages, damping, weight)
        excess_residual = F.greatest(
            F.max(F.col("residual") - (1 - damping) * slack * F.col("strength")),
            F.lit(0.0),
        )
        min_mass_per_strength = F.min(
            F.greatest("balanced", F.lit(1.0)) / F.col("strength")
        )
        error_bound = F.least(
            F.max("residual"),
            excess_residual + slack * (1 + tolerance) / min_mass_per_strength,
        )
        state, metrics = materialize_with_metrics(
            state, error=error_bound, thinnest=min_mass_per_strength
        )
        release_scratch_tables(previous_state)
        if (metrics["error"] or 0) <= tolerance:
            release_scratch_tables(*(transitions.table for transitions in stages))
            return state.selectExpr("id", "balanced AS mass")
        slack = HUB_SHARE * tolerance * metrics["thinnest"]
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
