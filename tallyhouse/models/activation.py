"""The probability of reaching full activation from each event, modelled as a sparse absorbing Markov chain.

States (event names) are hash-partitioned into blocks of bounded size. In each block Jacobi sweep, a task solves each
block's equations with a Krylov method, using the current estimates for states outside the block. The success and
failure probabilities both increase from 0, so ``1 - won - lost`` bounds the error. Sweeps run until it is negligible.

Long chains and cycles would cross blocks at every step, so while there is more than one block, states whose removal
does not increase the transition count are eliminated first. The chain never has more transitions than were observed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators.behavior import MILESTONES
from tallyhouse.operators.paths import count_transitions_to_goal
from tallyhouse.operators.rows import create_literal_df, join_skewed_lookup
from tallyhouse.session import checkpoint_df

BLOCK_MOVES = 1_000_000
TOLERANCE = 1e-10
# Maximum number of floats (128 MB) a task stores for its search directions before restarting the Krylov iteration.
_KRYLOV_NUMBERS = 1 << 24
# State elimination stops after the first pass that retains more than this fraction of the transitions.
_WORTHWHILE_SHARE = 0.97
_CHANCES = {"event_name": "string", "won": "double", "lost": "double"}


def activation_probability(
    events: DataFrame, goal: str = MILESTONES[-1], block_moves: int = BLOCK_MOVES
) -> DataFrame:
    """Return each event name's ``visits`` and ``probability`` of reaching ``goal`` via the observed transitions.

    Events that cannot reach the goal get exactly 0. ``block_moves`` affects performance but not the result.
    """
    transition_counts = checkpoint_df(count_transitions_to_goal(events, goal))
    is_goal = f"event_name = {literal(goal)}"
    moves = transition_counts.select(
        "event_name",
        "next_name",
        *aliased_columns(weight="double(steps)", wins=f"IF({is_goal}, steps, 0D)"),
    )
    moves, eliminated, n_blocks = _eliminate_states(
        _remove_self_loops(moves), block_moves
    )

    probabilities = _swept(moves, n_blocks).select("event_name", "won")
    for outgoing in reversed(eliminated):
        joined = join_skewed_lookup(
            outgoing, probabilities.toDF("next_name", "won"), ["next_name"]
        )
        back_substituted = joined.groupBy("event_name").agg(
            *aliased_columns(won="sum(wins + weight * coalesce(won, 0))")
        )
        probabilities = checkpoint_df(probabilities.union(back_substituted))
    visits = transition_counts.groupBy("event_name").agg(
        *aliased_columns(visits="sum(steps)")
    )
    probability_cols = aliased_columns(
        probability=f"IF({is_goal}, 1D, least(greatest(won, 0D), 1D))"
    )
    return visits.join(probabilities, "event_name").select(
        "event_name", "visits", *probability_cols
    )


def _remove_self_loops(moves: DataFrame) -> DataFrame:
    """Drop self-loops, which do not affect absorption. A null ``next_name`` is terminal, with success weight ``wins``."""
    return moves.filter("NOT event_name <=> next_name")


def _eliminate_states(
    moves: DataFrame, block_moves: int
) -> tuple[DataFrame, list[DataFrame], int]:
    """Return the remaining transitions, the eliminated states' outgoing transitions per pass, and the block count."""
    eliminated = []
    n_transitions = moves.count()
    prev_n_transitions = math.inf
    while block_moves < n_transitions <= _WORTHWHILE_SHARE * prev_n_transitions:
        eliminated.append(
            checkpoint_df(_select_eliminable_transitions(moves, seed=len(eliminated)))
        )
        moves = checkpoint_df(
            _remove_self_loops(_redirect_transitions(moves, eliminated[-1]))
        )
        n_transitions, prev_n_transitions = moves.count(), n_transitions
    return moves, eliminated, math.ceil(n_transitions / block_moves) or 1


def _select_eliminable_transitions(moves: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing transitions of an independent set of eliminable states, with weights summing to 1 per state."""
    endpoints = moves.selectExpr(
        "inline(array((event_name AS name, true AS leaves), (next_name AS name, false AS leaves)))"
    )
    degrees = endpoints.groupBy("name").agg(
        *aliased_columns(n_out="count_if(leaves)", n_in="count_if(NOT leaves)")
    )
    candidates = degrees.filter("n_out > 0 AND n_in * n_out <= n_in + n_out").select(
        "name"
    )
    conflicts = moves.join(candidates.toDF("event_name"), "event_name").join(
        candidates.toDF("next_name"), "next_name"
    )
    higher_hash_state = f"IF(xxhash64(event_name, {seed}) > xxhash64(next_name, {seed}), event_name, next_name)"
    independent_set = candidates.join(
        conflicts.select(*aliased_columns(name=higher_hash_state)), "name", "left_anti"
    ).toDF("event_name")
    outgoing = moves.join(independent_set, "event_name")
    totals = outgoing.groupBy("event_name").agg(*aliased_columns(total="sum(weight)"))
    normalised_weights = aliased_columns(weight="weight / total", wins="wins / total")
    return join_skewed_lookup(outgoing, totals, ["event_name"]).select(
        "event_name", "next_name", *normalised_weights
    )


def _redirect_transitions(moves: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Return the remaining states' transitions, redirecting any that enter an eliminated state to its successors."""
    remaining = moves.join(
        outgoing.select("event_name").distinct(), "event_name", "left_anti"
    )
    joined = remaining.join(
        outgoing.toDF("next_name", "beyond", "share", "share_won"), "next_name", "left"
    )
    weights = aliased_columns(
        weight="sum(weight * coalesce(share, 1))",
        wins="sum(wins + weight * coalesce(share_won, 0))",
    )
    return joined.groupBy(
        "event_name", *aliased_columns(next_name="IF(share IS NULL, next_name, beyond)")
    ).agg(*weights)


def _swept(moves: DataFrame, n_blocks: int) -> DataFrame:
    """Sweep until the error is within tolerance or stalls at floating-point precision. One block needs one sweep."""
    probabilities = create_literal_df(moves.sparkSession, _CHANCES, [])
    prev_total_error = math.inf
    while True:
        probabilities = checkpoint_df(_run_block_sweep(moves, probabilities, n_blocks))
        max_error, total_error = probabilities.selectExpr(
            "max(abs(1 - won - lost))", "sum(abs(1 - won - lost))"
        ).first()
        if (max_error or 0) <= TOLERANCE or total_error >= prev_total_error:
            return probabilities
        prev_total_error = total_error


def _run_block_sweep(
    moves: DataFrame, probabilities: DataFrame, n_blocks: int
) -> DataFrame:
    def solve_block(block: pa.Table) -> pa.Table:
        """Solve by conjugate residuals. Scaling by visits ensures convergence if no state's inflow exceeds its outflow."""
        encoded_states = pa.chunked_array(
            [*block["event_name"].chunks, *block["inner_name"].chunks]
        ).combine_chunks()
        encoded_states = encoded_states.dictionary_encode()
        n_states = len(encoded_states.dictionary)
        sources, targets = (
            encoded_states.indices.fill_null(-1).to_numpy().reshape(2, -1)
        )
        weights = block["weight"].to_numpy()
        scale = np.sqrt(np.bincount(sources, weights))
        is_internal = targets >= 0
        rows = sources[is_internal]
        columns = targets[is_internal]
        scaled_weights = weights[is_internal] / scale[rows] / scale[columns]

        def matvec(vector: np.ndarray) -> np.ndarray:
            return vector - np.bincount(
                rows, scaled_weights * vector[columns], n_states
            )

        def compute_correction(residual: np.ndarray) -> np.ndarray:
            directions, images = np.empty(
                (2, max(2, min(n_states, _KRYLOV_NUMBERS // (2 * n_states))), n_states)
            )
            correction = np.zeros(n_states)
            tolerance = 1e-9 * np.linalg.norm(residual)
            for k in range(len(directions)):
                image = matvec(residual)
                coefficients = images[:k] @ image
                image -= coefficients @ images[:k]
                norm = np.linalg.norm(image)
                if not norm or np.linalg.norm(residual) <= tolerance:
                    break
                directions[k], images[k] = (
                    residual - coefficients @ directions[:k]
                ) / norm, image / norm
                step_size = images[k] @ residual
                correction = correction + step_size * directions[k]
                residual = residual - step_size * images[k]
            return correction

        def solve_outcome(outcome: str) -> np.ndarray:
            rhs = np.bincount(sources, block[outcome].to_numpy()) / scale
            solution, residual = np.zeros(n_states), rhs
            while True:
                next_solution = solution + compute_correction(residual)
                if not np.linalg.norm(
                    next_residual := rhs - matvec(next_solution)
                ) < np.linalg.norm(residual):
                    return solution / scale
                solution, residual = next_solution, next_residual

        return pa.table(
            {
                "event_name": encoded_states.dictionary,
                "won": solve_outcome("won"),
                "lost": solve_outcome("lost"),
            }
        )

    source_block, target_block = (
        f"pmod(xxhash64({name}), {n_blocks})" for name in ("event_name", "next_name")
    )
    block_transitions = join_skewed_lookup(
        moves, probabilities.toDF("next_name", "won", "lost"), ["next_name"]
    ).select(
        "*",
        *aliased_columns(
            block=source_block,
            inner_name=f"IF({source_block} = {target_block}, next_name, NULL)",
        ),
    )
    # Aggregate each state's out-of-block transitions into one row, so a high out-degree does not cause task skew.
    outcome_aggs = aliased_columns(
        weight="sum(weight)",
        won="sum(IF(inner_name IS NULL, wins + weight * coalesce(won, 0), 0))",
        lost="sum(CASE WHEN next_name IS NULL THEN weight - wins WHEN inner_name IS NULL THEN weight * lost END)",
    )
    aggregated = (
        block_transitions.groupBy("block", "event_name", "inner_name")
        .agg(*outcome_aggs)
        .fillna(0)
    )
    return aggregated.groupBy("block").applyInArrow(
        solve_block, ", ".join(map(" ".join, _CHANCES.items()))
    )
