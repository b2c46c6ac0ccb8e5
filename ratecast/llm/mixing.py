"""Resample a corpus to target domain weights under soft domain membership, using only DataFrame operations.

A document with ``t`` tokens, sampled at rate ``r``, is expected to contribute ``r * t * p`` tokens to a
domain in which it has the posterior ``p``. The rates minimise the squared errors between the domains'
expected totals and their targets, each divided by the domain's size. With this weighting, a gradient
step size of 1 is always stable, and with hard memberships the first step is exact.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import pack_rows, unpack_rows
from ratecast.workspace import materialize, materialize_last

# Each step extends the rate expression over the last materialized table, so checkpoint at this interval.
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixSettings:
    """Token budget and optimiser limits for fitting a mixture.

    ``total_tokens`` defaults to the size of the corpus. Rates have no upper bound unless ``max_rate``
    sets one. The fit converges when a gradient step would move less than ``tolerance`` of the tokens, or
    stops with a warning after ``max_steps``, if set. It also warns if a domain then misses its
    target by more than ``max_gap`` of the token budget.
    """

    total_tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 2e-4
    max_steps: int | None = None
    max_gap: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A fitted corpus mixture. ``rates`` holds the memberships with each document's sampling ``rate`` and ``copies``.

    ``targets`` maps each domain to its target token count, including domains with no documents.
    """

    domains: tuple[str, ...]
    rates: DataFrame
    targets: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        memberships: DataFrame,
        domains: Sequence[str],
        weights: Mapping[str, float],
        settings: MixSettings = MixSettings(),
    ) -> Mixture:
        """Fit sampling rates by accelerated projected gradient descent, starting from 1; each step is one scan.

        ``memberships`` come from :meth:`DomainClassifier.posteriors`. ``weights`` are normalised to sum
        to 1, and missing weights default to 0. Infeasible targets get a least-squares fit and a
        warning; :meth:`gaps` reports the residuals. With no domains every rate stays 1. A document
        without tokens always has rate 0, and empty input gives empty rates.

        ``copies`` is the rate rounded stochastically using a hash of the document key, so it is unbiased.
        """
        if not all(0 <= weight < math.inf for weight in weights.values()) or not sum(
            weights.values()
        ):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )
        shares = [weights.get(domain, 0) / sum(weights.values()) for domain in domains]
        uniform_draw = F.pmod(
            F.xxhash64(F.lit(settings.seed), "doc"), F.lit(1 << 32)
        ) / (1 << 32)

        def compute_rates() -> DataFrame:
            return _optimise_rates(memberships, shares, settings).withColumn(
                "copies", F.floor(F.col("rate") + uniform_draw)
            )

        rates = materialize_last(memberships.sparkSession, compute_rates)
        budget = settings.total_tokens
        if budget is None:
            budget = rates.agg(_token_total(F.lit(1.0))).first()[0]
        targets = {
            domain: budget * weights.get(domain, 0) / sum(weights.values())
            for domain in [*domains, *weights]
        }
        mixture = cls(tuple(domains), rates, targets)
        large_gaps = {
            domain: round(gap)
            for domain, gap in mixture.gaps().items()
            if abs(gap) > settings.max_gap * budget
        }
        if large_gaps:
            warnings.warn(
                f"Domains miss their targets by so many tokens: {large_gaps}",
                RuntimeWarning,
                stacklevel=2,
            )
        return mixture

    def expected_tokens(self) -> dict[str, float]:
        """Return the expected token count of each domain in the mixture."""
        totals = self.rates.agg(
            _domain_totals(len(self.domains), F.col("rate")), F.count("*")
        ).first()[0]
        return dict(zip(self.domains, totals))

    def gaps(self) -> dict[str, float]:
        """Return each domain's expected token count minus its target."""
        expected = self.expected_tokens()
        return {
            domain: expected.get(domain, 0.0) - target
            for domain, target in self.targets.items()
        }

    def sample(self, docs: DataFrame) -> DataFrame:
        """Emit each row of the fitted ``docs`` ``copies`` times, numbered from 1 in the ``copy`` column.

        An existing ``copy`` column is replaced and others pass through. Duplicate rows are sampled identically.
        """
        sampled = pack_rows(docs).join(
            self.rates.filter("copies > 0").select("doc", "copies"), "doc"
        )
        return unpack_rows(
            sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))),
            {"copy": F.col("copy")},
        )


def _token_total(rate: Column) -> Column:
    return F.coalesce(F.sum(rate * F.col("n_rows") * F.col("n_tokens")), F.lit(0.0))


def _domain_totals(n_domains: int, rate: Column) -> Column:
    return F.array(
        *(_token_total(rate * F.col("posteriors")[d]) for d in range(n_domains))
    )


def _optimise_rates(
    memberships: DataFrame, shares: Sequence[float], settings: MixSettings
) -> DataFrame:
    """Add a ``rate`` column fitted with FISTA (Beck and Teboulle, 2009).

    Gradients are evaluated at the lookahead point ``ahead``, which is the rate plus its momentum.
    """
    has_tokens = (F.col("n_tokens") > 0).cast("double")
    df = materialize(memberships.withColumns({"rate": has_tokens, "ahead": has_tokens}))
    rate = F.col("rate")
    lookahead = F.col("ahead")
    next_rate = F.col("stepped")
    domain_sizes, corpus_tokens = df.agg(
        _domain_totals(len(shares), rate), _token_total(rate)
    ).first()
    budget = corpus_tokens if settings.total_tokens is None else settings.total_tokens

    totals = domain_sizes
    for step in islice(count(), settings.max_steps):
        residuals = [
            (total - share * budget) / max(size, 1.0)
            for total, share, size in zip(totals, shares, domain_sizes)
        ]
        gradient = sum(
            (F.col("posteriors")[d] * residual for d, residual in enumerate(residuals)),
            F.lit(0.0),
        )
        projected = F.least(
            F.greatest(lookahead - has_tokens * gradient, F.lit(0.0)),
            F.lit(settings.max_rate),
        )
        df = df.withColumn("stepped", projected)
        next_lookahead = next_rate + step / (step + 3) * (next_rate - rate)
        totals, token_delta = df.agg(
            _domain_totals(len(shares), next_lookahead),
            _token_total(F.abs(next_rate - lookahead)),
        ).first()
        df = df.withColumns({"rate": next_rate, "ahead": next_lookahead}).drop(
            "stepped"
        )
        if token_delta <= settings.tolerance * max(budget, 1.0):
            break
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            df = materialize(df)
    else:
        warnings.warn(
            f"The rates had not settled after {settings.max_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return df.drop("ahead")
