"""Tests for the peak memory usage of the text kernels on a single very long document."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from tests.llm.corpora import generate_text
from wakeline.llm import quality_rules
from wakeline.llm.arrays import TextBuffer
from wakeline.llm.quality_classifier import describe_passages
from wakeline.llm.shingles import shingle_sets


@pytest.mark.parametrize(
    ("kernel", "bytes_per_byte"),
    [
        pytest.param(describe_passages, 3, id="passage features"),
        pytest.param(partial(shingle_sets, width=5), 16, id="shingles"),
        pytest.param(quality_rules._compute_text_counts, 24, id="rule counts"),
    ],
)
def test_peak_memory_is_bounded_by_multiple_of_input_size(kernel, bytes_per_byte):
    text_buffer = TextBuffer.of(pa.array([f"{generate_text(1, 100_000)}\n" * 32]))
    tracemalloc.start()
    try:
        kernel(text_buffer)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < bytes_per_byte * len(text_buffer.data)
