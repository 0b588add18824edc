"""Balanced sampling with the cube method (Deville and Tillé, 2004; Chauvet and Tillé, 2006).

`probs` holds the units' inclusion probabilities, and `balance_matrix` has one column per balancing constraint. Each
step moves the probabilities along a direction in the constraints' null space until one reaches 0 or 1. This preserves
the balancing totals, and the sign of the step is drawn so that each unit's expected probability is also unchanged.
"""

import numpy as np

_PROBABILITY_TOLERANCE = 1e-9
# Resolving the highest-weight unit first requires a step over all undecided units, so wait until only this many remain.
_SMALL_UNIT_COUNT = 96


def run_flight_phase(
    probs: np.ndarray, balance_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most one unit per constraint to 0 or 1, preserving the balancing totals exactly.

    Pass units by descending weight: the last steps resolve them in order, which keeps the landing phase error small.
    """
    probs = probs.copy()
    n_constraints = balance_matrix.shape[1]
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > n_constraints:
        direction = (
            _find_first_unit_direction(probs[undecided], balance_matrix[undecided])
            if len(undecided) <= _SMALL_UNIT_COUNT
            else None
        )
        if direction is not None:
            groups = undecided[None]
            directions = direction[None]
        else:
            # A group of n_constraints + 1 units always has a null-space direction, and all groups can step at once.
            groups = undecided[
                : len(undecided) - len(undecided) % (n_constraints + 1)
            ].reshape(-1, n_constraints + 1)
            directions = np.linalg.svd(balance_matrix[groups])[0][:, :, -1]
        probs[groups] = _random_walk_step(probs[groups], directions, rng)
    return probs


def land(
    probs: np.ndarray, balance_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the landing phase: resolve the remaining units by dropping constraints one at a time, last column first."""
    for n_constraints in reversed(range(balance_matrix.shape[1])):
        probs = run_flight_phase(probs, balance_matrix[:, :n_constraints], rng)
    return probs


def _find_first_unit_direction(
    probs: np.ndarray, balance_matrix: np.ndarray
) -> np.ndarray | None:
    """Return the null-space direction that moves the first unit and changes the others least, if one exists."""
    std_devs = np.sqrt(probs * (1 - probs))
    basis = np.linalg.qr(balance_matrix * std_devs[:, None])[0]
    direction = -basis @ basis[0]
    direction[0] += 1
    return direction * std_devs if direction[0] > 1e-6 else None


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of `probs` randomly forward or backward along its direction to the boundary of the unit cube."""
    with np.errstate(divide="ignore"):
        forward_step = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        backward_step = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    new_probs = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        np.abs(new_probs - new_probs.round()) < _PROBABILITY_TOLERANCE,
        new_probs.round(),
        new_probs,
    )
