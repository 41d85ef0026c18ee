"""A bounded summary of scored rows from which curve areas can be told at any time.

Scores are placed on a line of 2^64 positions, highest score first.  A node
counts the positive and negative rows in a range of 2^level positions that
starts at a multiple of its length; a single score is a node of level 0.  Nodes
are merged into the widest range that stays light: its rows are few beside the
rows with higher scores, and its positive (negative) rows few beside all
positive (negative) ones.

Ranges are nested or apart, never crossing.  A score therefore lies in at most
one wider node per level, so the error does not build up with the number of
merges, whatever the order in which the rows come.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# The share of rows that a merged range may hold.  Even if all 64 levels held that
# share over one score, an area would be off by less than 0.01.
LIGHT = 1 / 8000

TOP_LEVEL = 63
SIGN = np.uint64(1 << 63)


def positions(scores: np.ndarray) -> np.ndarray:
    """The place of each score on the line; higher scores come first, NaN before all."""
    plain = np.asarray(scores, dtype=np.float64) + 0.0
    plain = np.where(np.isnan(plain), np.nan, plain)
    bits = plain.view(np.uint64)
    rising = np.where(bits >= SIGN, ~bits, bits | SIGN)
    return ~rising


def _sums(starts: np.ndarray, values: np.ndarray, low: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What nodes starting before ``low``, and from ``low`` to ``last``, hold."""
    running = np.concatenate([[0], np.cumsum(values)])
    before = running[np.searchsorted(starts, low, "left")]
    return before, running[np.searchsorted(starts, last, "right")] - before


def merge_nodes(nodes: pd.DataFrame, light: float = LIGHT) -> pd.DataFrame:
    """The nodes ``start, level, positives, negatives`` of one curve, merged as far
    as ranges stay light.  ``start`` is held as a signed number with the same bits."""
    nodes = nodes.groupby(["start", "level"], as_index=False)[["positives", "negatives"]].sum()
    start = nodes["start"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(start, kind="stable")
    start, nodes = start[order], nodes.iloc[order]
    level, pos, neg = (nodes[c].to_numpy(np.int64) for c in ("level", "positives", "negatives"))
    all_pos, all_neg = pos.sum(), neg.sum()
    # A range inside a light one is light, so the widest is found by halving.
    fits, too_wide = level.copy(), np.full(len(level), TOP_LEVEL + 1)
    while (fits + 1 < too_wide).any():
        tried = np.where(fits + 1 < too_wide, (fits + too_wide) // 2, fits)
        inside = (np.uint64(1) << tried.astype(np.uint64)) - np.uint64(1)
        low, last = start & ~inside, start | inside
        pos_above, pos_in = _sums(start, pos, low, last)
        neg_above, neg_in = _sums(start, neg, low, last)
        is_light = (
            (pos_in + neg_in <= light * (pos_above + neg_above))
            & (pos_in <= light * all_pos)
            & (neg_in <= light * all_neg)
        )
        fits, too_wide = np.where(is_light, tried, fits), np.where(is_light | (tried == fits), too_wide, tried)
    inside = (np.uint64(1) << fits.astype(np.uint64)) - np.uint64(1)
    merged = pd.DataFrame(
        {"start": (start & ~inside).view(np.int64), "level": fits.astype(np.int32), "positives": pos, "negatives": neg}
    )
    return merged.groupby(["start", "level"], as_index=False)[["positives", "negatives"]].sum()


def curve_areas_of(nodes: pd.DataFrame) -> tuple[float | None, float | None]:
    """The ROC and precision-recall areas, each node being one threshold in the
    middle of its range; None without positive or without negative rows."""
    start = nodes["start"].to_numpy(np.int64).view(np.uint64)
    half = (np.uint64(1) << nodes["level"].to_numpy(np.uint64)) >> np.uint64(1)
    order = np.argsort(start + half, kind="stable")
    d_tp, d_fp = (nodes[c].to_numpy(np.float64)[order] for c in ("positives", "negatives"))
    tp, fp = np.cumsum(d_tp), np.cumsum(d_fp)
    if not len(order) or not tp[-1] or not fp[-1]:
        return None, None
    roc = np.sum(d_fp * (tp - d_tp / 2)) / (tp[-1] * fp[-1])
    precision = tp / (tp + fp)
    previous = np.concatenate([precision[:1], precision[:-1]])
    pr = np.sum(d_tp * (precision + previous)) / (2 * tp[-1])
    return float(min(roc, 1.0)), float(min(pr, 1.0))
