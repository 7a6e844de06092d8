"""Tests that unused Arrow memory is released to the OS after processing a batch of texts."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa

from tillscope.llm.tasks import iter_text_slices


def test_releases_unused_memory_after_last_slice(monkeypatch):
    texts = pa.array(["x" * 1_000_000] * 5)
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pool)
    actual = [
        (len(texts[text_slice]), pool.release_unused.call_count)
        for text_slice in iter_text_slices(texts)
    ]
    assert actual == [(2, 0), (2, 0), (1, 0)]
    assert pool.release_unused.call_count == 2
