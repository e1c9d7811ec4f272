"""Tests that the memory reuse wrapper is transparent to callers and to Spark."""

import inspect

import numpy as np
import pytest
from pyspark import cloudpickle

from marketmill.llm.core import memory


def _total(size: int) -> int:
    return int(np.ones(size, np.int64).sum())


@pytest.mark.parametrize("has_glibc", [True, False])
def test_pickled_wrapper_preserves_results_errors_and_signature(has_glibc, monkeypatch):
    if not has_glibc:
        monkeypatch.setattr(memory, "_glibc", lambda: None)
    unpickled_fn = cloudpickle.loads(cloudpickle.dumps(memory.reusing_memory(_total)))
    assert unpickled_fn(2**20) == 2**20
    assert inspect.getfullargspec(unpickled_fn).args == ["size"]
    with pytest.raises(ValueError):
        unpickled_fn(-1)
