"""Similarity digests made of a text's improbable features (after Roussev, 2010).

Every window of 32 bytes has an entropy score, and is ranked by how rare that score is in the
corpus. Each neighbourhood of 32 windows votes for its rarest, and windows with enough votes are the
text's features. The choice depends only on the bytes nearby, so it survives edits elsewhere. The
features go, in order, into a chain of small Bloom filters, and two chains are compared by their
common bits.
"""

import base64
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.llm import batches
from wattmark.llm.batches import mix, offsets, run_starts, sliding, with_computed
from wattmark.llm.columns import whole_text
from wattmark.session import tune

WINDOW, MIN_VOTES = 32, 12
TOP_SCORE, MONOTONOUS_SCORE = 1000, 100
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
# Overlap counts from this many standard deviations above chance, or where it is complete.
SIGNIFICANCE = 5
# Two bytes that UTF-8 never has: one parts the texts of a batch, and one pads those that are short.
BORDER, PADDING = b"\xfe", b"\xff"
WINDOWS_AT_ONCE = 2**16


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Each entropy score's rank by its frequency among all windows of all texts, the rarest first.

    Nearly constant windows come last however rare they are, because they identify nothing. Only
    fingerprints made with the same ranks can be compared, so keep these with them.
    """

    def histogram(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TOP_SCORE + 2, np.int64)
        for chunk in chunks:
            data, _ = _joined(chunk[0])
            for first in range(0, len(data) - WINDOW, WINDOWS_AT_ONCE):
                scores = entropy_scores(
                    data[first : first + WINDOWS_AT_ONCE + WINDOW - 1]
                )
                counts += np.bincount(scores, minlength=len(counts))
        seen = np.flatnonzero(counts[:-1])
        yield pa.record_batch({"score": seen, "n": counts[seen]})

    tune(docs.sparkSession, batches.TUNING)
    partial = docs.select(_text_bytes()).mapInArrow(histogram, "score long, n long")
    totals = dict(partial.groupBy("score").sum("n").collect())
    order = sorted(
        range(TOP_SCORE + 1), key=lambda s: (s <= MONOTONOUS_SCORE, totals.get(s, 0))
    )
    return np.argsort(order)


def with_fingerprint(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Add `fingerprint`, the chain of filters for the whole `text`, in base 64.

    Equal texts have equal fingerprints, whatever their other columns hold. A text shorter than a
    window, the null or empty one included, is its own single feature. Of equally rare windows the
    first gets the vote.
    """

    def fingerprints(texts: pa.Array) -> list[list[str]]:
        data, starts = _joined(texts)
        places = _feature_places(data, ranks)
        hashes = reduce(mix, sliding_window_view(data, WINDOW)[places].view("<u8").T)
        return [
            [
                _chain(own)
                for own in np.split(hashes, np.searchsorted(places, starts[1:]))
            ]
        ]

    return with_computed(docs, fingerprints, "fingerprint string", _text_bytes())


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is null.

    Each filter is matched with the best of the other chain. The result is the share of all set bits
    that these matches have in common beyond chance. It is symmetric, and 1 for equal fingerprints.
    """

    @F.arrow_udf("double")
    def overlap(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        pairs = zip(lefts.to_pylist(), rights.to_pylist())
        return pa.array(
            [_overlap(a, b) if a and b else None for a, b in pairs], pa.float64()
        )

    return overlap(left, right)


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Each window's entropy in thousandths of the highest possible; one more if it has a border.

    Moving a window changes two byte counts, so the sum of c log c is a running total. It is kept in
    integers, and therefore does not depend on where the data starts.
    """
    counts = np.arange(WINDOW + 1)
    mass = counts * np.log(np.maximum(counts, 1))
    gain = np.diff(np.rint(mass / mass[-1] * (TOP_SCORE << 16))).astype(np.int32)

    padded = np.pad(data, (WINDOW, 0))
    equal_before, equal_after = np.zeros((2, len(padded)), np.uint8)
    for gap in range(1, WINDOW):
        equal = (padded[gap:] == padded[:-gap]).view(np.uint8)
        equal_before[gap:] += equal
        equal_after[:-gap] += equal
    change = gain.take(equal_after[:-WINDOW]) - gain.take(equal_before[WINDOW:])
    scores = np.cumsum(change, dtype=np.int32)[WINDOW - 1 :] >> 16
    scores[sliding(np.logical_or, data == ord(BORDER), WINDOW)] = TOP_SCORE + 1
    return scores


def _text_bytes() -> Column:
    return F.make_valid_utf8(whole_text()).cast("binary").alias("data")


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a border after each and a wide one at both ends, and where each starts."""
    parts = [text.ljust(WINDOW, PADDING) + BORDER for text in texts.to_pylist()]
    margin = BORDER * 2 * WINDOW
    starts = offsets([len(part) for part in parts])[:-1] + len(margin)
    return np.frombuffer(b"".join([margin, *parts, margin]), np.uint8), starts


def _feature_places(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the windows with enough votes start. No neighbourhood reaches across a border."""
    rank_of = np.append(ranks, TOP_SCORE + 1).astype(np.int32)
    place_bits = WINDOWS_AT_ONCE.bit_length()
    places = []
    for first in range(0, len(data) - 3 * WINDOW, WINDOWS_AT_ONCE):
        scores = entropy_scores(data[first : first + WINDOWS_AT_ONCE + 3 * WINDOW])
        ranked = rank_of.take(scores) << place_bits | np.arange(
            len(scores), dtype=np.int32
        )
        winners = sliding(np.minimum, ranked, WINDOW)
        reigns = np.flatnonzero(run_starts(winners))
        chosen = (
            winners[reigns[np.diff(reigns, append=len(winners)) >= MIN_VOTES]]
            % 2**place_bits
        )
        is_own = (WINDOW <= chosen) & (chosen < WINDOW + WINDOWS_AT_ONCE)
        places.append(
            first + chosen[is_own & (scores[chosen] <= TOP_SCORE)].astype(np.int64)
        )
    return np.concatenate(places)


def _chain(hashes: np.ndarray) -> str:
    """Fill one filter after another with a text's distinct features."""
    hashes = hashes[np.sort(np.unique(hashes, return_index=True)[1])]
    width = FILTER_BITS.bit_length() - 1
    shifts = 64 - width * np.arange(1, BITS_PER_FEATURE + 1, dtype=np.uint64)
    filter_of = np.arange(len(hashes))[:, None] // FILTER_FEATURES
    filters = np.zeros((filter_of[-1, 0] + 1, FILTER_BITS), bool)
    filters[filter_of, (hashes[:, None] >> shifts) & (FILTER_BITS - 1)] = True
    return base64.b64encode(np.packbits(filters)).decode()


def _overlap(left: str, right: str) -> float:
    step = FILTER_BITS // 8
    chains = [
        [int.from_bytes(data[at : at + step]) for at in range(0, len(data), step)]
        for data in map(base64.b64decode, (left, right))
    ]
    shared = sum(
        sum(max(_shared_bits(own, other) for other in others) for own in chain)
        for chain, others in (chains, chains[::-1])
    )
    return shared / sum(bits.bit_count() for chain in chains for bits in chain)


def _shared_bits(one: int, other: int) -> float:
    """How many bits two filters are estimated to owe to common features."""
    common = (one & other).bit_count()
    sizes = (one.bit_count(), other.bit_count())
    fewer = min(sizes)
    density = max(sizes) / FILTER_BITS
    by_chance = fewer * density
    deviation = (by_chance * (1 - density) * (1 - fewer / FILTER_BITS)) ** 0.5
    if (
        one != other
        and common - by_chance < SIGNIFICANCE * deviation + BITS_PER_FEATURE / 2
    ):
        return 0
    return fewer * ((common - by_chance) / (fewer - by_chance))
