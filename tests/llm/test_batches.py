"""Working memory of text passes."""

import re
import tracemalloc
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalspark.llm import batches
from vitalspark.llm.near_duplicates import shingle_sets
from vitalspark.llm.toxicity import features, word_hashes


def test_passes_over_many_texts_need_little_memory():
    """A worker keeps what its largest pass took, so passes stay small however large a batch is."""
    texts = pa.record_batch([pa.array([f"made up text {i} " * 200 for i in range(2_000)])], ["text"])
    assert texts.nbytes > 6_000_000
    batches._powers.clear()  # as in a process that has not seen a text yet
    tracemalloc.start()
    try:
        for part in batches.slices([texts], "text"):
            features(part.column("text"), word_hashes(["text"]), np.ones(1))
            for _ in shingle_sets(*batches.text_bytes(part.column("text")), 5):
                pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60_000_000


def own_memory() -> int:
    """Bytes of this process that belong to no file."""
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) << 10


def test_memory_of_past_batches_goes_back():
    """A worker waits for its next task without the memory of the last one."""

    def read() -> Iterator[pa.RecordBatch]:
        for size in (1_000, 2_000, 3_000):
            yield pa.record_batch([pc.binary_repeat(pa.array(["made up text "] * 1_000), size)], ["text"])

    pa.default_memory_pool().release_unused()
    before = own_memory()
    assert sum(part.num_rows for part in batches.slices(read(), "text")) == 3_000
    assert own_memory() - before < 10_000_000
