"""Which words are taken for the reason of a document's label."""

import math

import numpy as np
import pytest

from shoplens.llm.toxicity import _evidence


def test_evidence_equals_observed_against_expected_counts():
    toxic, clean, all_toxic, all_clean = np.array([9, 3, 1, 0, 10]), np.array([0, 2, 30, 5, 30]), 10, 30
    found = _evidence(toxic, clean, all_toxic, all_clean)
    for value, bad, good in zip(found, toxic, clean):
        if bad / all_toxic <= good / all_clean:
            assert value == 0
            continue
        table = [(bad, all_toxic, bad + good), (good, all_clean, bad + good),
                 (all_toxic - bad, all_toxic, 40 - bad - good), (all_clean - good, all_clean, 40 - bad - good)]
        plain = 2 * sum(seen * math.log(seen / (of * both / 40)) for seen, of, both in table if seen)
        assert value == pytest.approx(plain, abs=1e-6)
