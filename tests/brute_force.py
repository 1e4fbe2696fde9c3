"""Naive single-machine reference implementations of the choice models, independent of the library."""

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Choices:
    """In-memory choice data. ``terms`` maps each name to a (situation, alternative) array."""

    table: pd.DataFrame
    alternatives: list
    terms: dict
    offered: np.ndarray
    chosen: np.ndarray

    def design(self, names):
        return np.stack([self.terms[name] for name in names], axis=2)

    def where(self, mask):
        mask = np.asarray(mask)
        terms = {name: values[mask] for name, values in self.terms.items()}
        return Choices(
            self.table[mask],
            self.alternatives,
            terms,
            self.offered[mask],
            self.chosen[mask],
        )

    def utilities(self, coefficients):
        """Compute utilities. Each coefficient is a scalar or has one value per situation."""
        term_coefficients = {
            name: value for name, value in coefficients.items() if name in self.terms
        }
        return sum(
            np.reshape(value, (-1, 1)) * self.terms[name]
            for name, value in term_coefficients.items()
        )


def _choices(table, choice, alternatives, attributes, chooser_vars=(), offered=None):
    shape = len(table), len(alternatives)
    terms = dict(attributes)
    for j, alt in enumerate(alternatives):
        indicator = terms[f"{alt}:(intercept)"] = np.broadcast_to(
            np.eye(shape[1])[j], shape
        )
        for name in chooser_vars:
            terms[f"{alt}:{name}"] = np.where(indicator, table[[name]].to_numpy(), 0.0)
    chosen = np.stack([np.asarray(choice == alt) for alt in alternatives], axis=1)
    offered = np.ones(shape, bool) if offered is None else offered
    is_finite = np.isfinite(list(terms.values())).all(axis=(0, 2))
    return Choices(table, alternatives, terms, offered, chosen).where(
        is_finite & chosen.any(1)
    )


def _read_table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet").drop_duplicates()


def _attribute_matrix(table, prefix, alternatives):
    return table[[f"{prefix}_{alt.lower()}" for alt in alternatives]].to_numpy()


def load_heating(folder):
    table = _read_table(folder, "heating_choices")
    systems = ["ec", "er", "gc", "gr", "hp"]
    costs = {
        "install_cost": _attribute_matrix(table, "ic", systems),
        "operating_cost": _attribute_matrix(table, "oc", systems),
    }
    return _choices(table, table.depvar, systems, costs, ["income"])


def cooling(folder):
    table = _read_table(folder, "cooling_choices")
    systems = [
        "ec",
        "ecc",
        "er",
        "erc",
        "gc",
        "gcc",
        "hpc",
    ]
    has_cooling = [len(system) == 3 for system in systems]
    costs = {name: _attribute_matrix(table, name, systems) for name in ("ich", "och")}
    costs |= {
        name: np.where(has_cooling, table[[name]].to_numpy(), 0.0)
        for name in ("icca", "occa")
    }
    return _choices(table, table.depvar, systems, costs)


def load_rail(folder):
    table = _read_table(folder, "rail_choices").dropna(subset="id")
    attributes = {
        name: -_attribute_matrix(table, name, "AB")
        for name in ("price", "time", "change", "comfort")
    }
    return _choices(table, table.choice, ["A", "B"], attributes)


def load_travel(folder):
    offers = _read_table(folder, "trip_offers")
    modes = ["air", "car", "coach", "rail", "taxi"]
    names = ["price", "duration", "transfers"]
    offers["booked"] = offers.chosen.eq(True)
    offers["sound"] = offers.alt.isin(modes) & np.isfinite(offers[names]).all(axis=1)
    valid = offers.groupby("situation_id").filter(
        lambda group: len(group) > 1
        and group.sound.all()
        and group.alt.is_unique
        and group.booked.sum() == 1
    )
    pivots = {
        name: valid.pivot(index="situation_id", columns="alt", values=name)[modes]
        for name in names
    }
    booked = valid[valid.booked].sort_values("situation_id")
    attributes = {name: pivot.fillna(0).to_numpy() for name, pivot in pivots.items()}
    return _choices(
        booked,
        booked.alt,
        modes,
        attributes,
        offered=pivots["price"].notna().to_numpy(),
    )


def _log_sum_exp(values, mask):
    """Compute a masked log-sum-exp along axis 1; 0 if no entry is selected. Accepts complex values."""
    row_max = np.where(mask, values.real, -1e300).max(1, keepdims=True)
    total = (mask * np.exp(np.where(mask, values - row_max, 0))).sum(1, keepdims=True)
    return np.where(total == 0, 0, row_max + np.log(np.where(total == 0, 1, total)))


def log_probabilities(data, coefficients, nests=None):
    """Compute log choice probabilities. ``nests`` lists (members, dissimilarity name or None)."""
    utility = data.utilities(coefficients)
    log_p_within = 0
    nest_utilities = []
    nest_offered = []
    alt_to_nest = np.zeros(len(data.alternatives), int)
    for nest_index, (members, name) in enumerate(nests or [(data.alternatives, None)]):
        scale = coefficients.get(name, 1.0)
        in_nest = np.isin(data.alternatives, members)
        log_sum = _log_sum_exp(utility / scale, data.offered & in_nest)
        log_p_within = log_p_within + in_nest * (utility / scale - log_sum)
        nest_utilities.append(scale * log_sum[:, 0])
        nest_offered.append((data.offered & in_nest).any(1))
        alt_to_nest[in_nest] = nest_index
    nest_utilities = np.stack(nest_utilities, 1)
    log_p_nest = nest_utilities - _log_sum_exp(
        nest_utilities, np.stack(nest_offered, 1)
    )
    return np.where(data.offered, log_p_within + log_p_nest[:, alt_to_nest], -np.inf)


def probabilities(data, coefficients, nests=None):
    return np.exp(log_probabilities(data, coefficients, nests))


def log_likelihood(data, coefficients, nests=None):
    return log_probabilities(data, coefficients, nests)[data.chosen].sum()


def case_gradients(data, coefficients, nests=None, names=None):
    """Compute each situation's log-likelihood gradient by complex-step differentiation."""
    partials = []
    for name in names or coefficients:
        perturbed = {**coefficients, name: coefficients[name] + 1e-30j}
        partials.append(
            log_probabilities(data, perturbed, nests)[data.chosen].imag * 1e30
        )
    return np.stack(partials, 1)


def information(data, coefficients, names=None):
    design = data.design(names or coefficients)
    probs = probabilities(data, coefficients)
    centred = design - (probs[..., None] * design).sum(1, keepdims=True)
    return np.einsum("nj,nja,njb->ab", probs, centred, centred)


def fit_logit(data, names, fixed=None):
    """Fit a logit model by Newton's method; return the estimates by name and their covariance."""

    def to_coefficients(vector):
        return dict(zip(names, vector)) | (fixed or {})

    beta = np.zeros(len(names))
    design = data.design(names)
    for _ in range(30):
        gradient = np.einsum(
            "nj,njk->k",
            data.chosen - probabilities(data, to_coefficients(beta)),
            design,
        )
        step = np.linalg.solve(
            information(data, to_coefficients(beta), names), gradient
        )
        while (
            log_likelihood(data, to_coefficients(beta + step))
            < log_likelihood(data, to_coefficients(beta)) - 1e-8
        ):
            step /= 2
        beta = beta + step
    return dict(zip(names, beta)), np.linalg.inv(
        information(data, to_coefficients(beta), names)
    )


def normal_grid(dimensions, n_points):
    """Return Gauss-Hermite nodes and weights for independent standard normals."""
    nodes, weights = np.polynomial.hermite_e.hermegauss(n_points)
    indices = np.indices([n_points] * dimensions).reshape(dimensions, -1)
    return nodes[indices], (weights / weights.sum())[indices].prod(0)


def taste_draws(coefficients, random, nodes):
    """Yield the coefficients at each node. ``random`` maps names, in order, to a lognormal flag."""
    for node in nodes.T:
        draw = dict(coefficients)
        for row, (name, is_lognormal) in enumerate(random.items()):
            draw[name] += coefficients.get(f"sd.{name}", 0) * node[row]
            for column, z in zip(random, node):
                draw[name] += coefficients.get(f"chol.{column}:{name}", 0) * z
            draw[name] = np.exp(draw[name]) if is_lognormal else draw[name]
        yield draw


def unit_log_likelihoods(data, units, draws):
    """Return the sorted unit IDs and their log-likelihoods as a (draw, unit) array."""
    unit_ids, unit_indices = np.unique(units, return_inverse=True)
    return unit_ids, np.array(
        [
            np.bincount(unit_indices, log_probabilities(data, draw)[data.chosen])
            for draw in draws
        ]
    )
