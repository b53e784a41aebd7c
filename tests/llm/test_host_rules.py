import re

import numpy as np
import pytest
from halfstar.llm.host_rules import fit_prior
from halfstar.llm.queries import rule_verdicts
from halfstar.sources.tables import create_local_table


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    prior = fit_prior(
        create_local_table(
            spark,
            zip(doc_counts, failures),
            "host_documents bigint, host_failures bigint",
        )
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.15)
