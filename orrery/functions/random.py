"""Repeatable random draws derived from hashes of the row's identity.

A draw depends only on (seed, the identifying columns, a purpose tag), never on
partitioning or execution order, so re-running a job (or a lost task) gives the
same answer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *parts: Column | str | int) -> Column:
    """A uniform draw in the open interval (0, 1) keyed by ``parts``."""
    cols = [F.lit(seed).cast("long")] + [
        F.col(p) if isinstance(p, str) else (F.lit(p) if isinstance(p, int) else p) for p in parts
    ]
    h = F.pmod(F.xxhash64(*cols), F.lit(2**53).cast("long"))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, *parts: Column | str | int) -> Column:
    """Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, *parts, 101)
    u2 = uniform(seed, *parts, 202)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _proposals(seed: int, parts: tuple, tag: int, attempts: int) -> Column:
    """Array of (z, log u) pairs for Marsaglia and Tsang's method: a standard
    normal and the log of a uniform per attempt, all keyed by ``parts``."""
    return F.array(
        *[
            F.struct(
                standard_normal(seed, *parts, tag, 1000 + t).alias("z"),
                F.log(uniform(seed, *parts, tag, 2000 + t)).alias("lu"),
            )
            for t in range(attempts)
        ]
    )


def _first_accepted(shape: Column, proposals: Column) -> Column:
    """Gamma(shape, 1) value of the first accepted proposal; the mean (shape) if none is."""
    d = shape - F.lit(1.0 / 3.0)
    c = F.lit(1.0) / F.sqrt(9.0 * d)

    def cube(p: Column) -> Column:
        return F.pow(F.lit(1.0) + c * p["z"], 3)

    def accepted(p: Column) -> Column:
        v = cube(p)
        safe_v = F.when(v > 0, v).otherwise(F.lit(1.0))
        return (v > 0) & (p["lu"] < 0.5 * p["z"] * p["z"] + d - d * v + d * F.log(safe_v))

    first = F.get(F.filter(proposals, accepted), 0)
    return F.coalesce(d * cube(first), shape)


def with_beta_draw(
    df: DataFrame,
    alpha: Column,
    beta: Column,
    seed: int,
    parts: tuple,
    name: str,
    attempts: int = 8,
) -> DataFrame:
    """Add column ``name``: a Beta(alpha, beta) draw (alpha, beta >= 1) keyed by ``parts``.

    The draw is X / (X + Y) with X ~ Gamma(alpha) and Y ~ Gamma(beta) by
    Marsaglia and Tsang's method. Each attempt is accepted with probability
    above 0.95 for shapes >= 1, so all ``attempts`` fail with probability below
    1e-10 (the shape itself is then used). The proposals are hashed in one
    projection and the acceptance test runs in the next, so neither expression
    outgrows code generation and no hash is computed twice.
    """
    base = df.columns
    step = df.select(
        "*",
        alpha.alias("_shape_a"),
        beta.alias("_shape_b"),
        _proposals(seed, parts, 11, attempts).alias("_prop_a"),
        _proposals(seed, parts, 22, attempts).alias("_prop_b"),
    )
    gammas = step.select(
        *base,
        _first_accepted(F.col("_shape_a"), F.col("_prop_a")).alias("_gamma_a"),
        _first_accepted(F.col("_shape_b"), F.col("_prop_b")).alias("_gamma_b"),
    )
    return gammas.select(*base, (F.col("_gamma_a") / (F.col("_gamma_a") + F.col("_gamma_b"))).alias(name))
