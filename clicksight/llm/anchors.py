"""Anchors: a way to bring equal strings of a fixed length together without listing them all.

A string's anchor is the gram in it with the smallest hash, the leftmost if there
are several. Neighbouring strings mostly share their anchor and form a segment, so
the segments of a sequence cover each of its strings once. Equal strings have equal
anchors, hence only segments with a common anchor can hold the same string.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of 64-bit values."""
    value = (left * np.uint64(0x9E3779B97F4A7C15)) ^ ((right + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    value = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ value >> np.uint64(32)


def gram_hashes(values: np.ndarray, width: int, length: int) -> np.ndarray:
    """Hash of the ``length`` items from each position on, where ``values`` holds ``width`` items each.

    ``length`` is ``width`` times a power of two.
    """
    while width < length:
        values = joined_hashes(values[:-width], values[width:])
        width *= 2
    return values


def anchored_segments(hashes: np.ndarray, grams: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor hash of each segment, for strings of ``grams`` grams."""
    strings = len(hashes) - grams + 1
    if strings < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The smallest value of each string's grams, from running minima within blocks of that width.
    ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // grams) * grams, np.iinfo(np.uint64).max)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, grams)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[:strings], ahead[grams - 1 :][:strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts, np.diff(starts, append=strings), hashes[anchors[starts]].view(np.int64)


def covered_spans(runs: Iterable[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal spans covered by runs (first string, number of strings) of strings of ``length`` items."""
    spans: list[tuple[int, int]] = []
    for start, strings in sorted(runs):
        end = start + strings + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
