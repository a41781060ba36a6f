"""Tests that corpus jobs keep memory usage low in the submitting process."""

import tracemalloc

from barloom.llm import byte_bpe, staging


def test_recent_characters_has_low_peak_memory():
    tracemalloc.start()
    try:
        recent_chars = byte_bpe.recent_characters.__wrapped__()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5_000_000
    assert list(recent_chars) == sorted(set(recent_chars)) and not set(
        recent_chars
    ) & set("aZ9é中")


def test_freed_memory_is_released_after_each_staged_table(spark, monkeypatch):
    release_results = []
    original_release = staging.release_freed_memory
    monkeypatch.setattr(
        staging,
        "release_freed_memory",
        lambda session: release_results.append(original_release(session)),
    )
    assert staging.stage(spark.range(3), "numbers").count() == 3
    assert release_results == [True]
