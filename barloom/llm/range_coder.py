"""An adaptive context-mixing range coder for blocks of token ids.

Each id is coded under a weighted sum of three models. Order 0 uses the id frequencies seen so far in the block.
Orders 1 and 2 each predict the id that has most often followed the previous one or two ids. The mixing weights depend
on the confidence of those two and on whether they agree, and adapt towards the order that has predicted best. The
model is reset for every block, so blocks can be decoded independently.

A block is split into lanes of consecutive ids. The lanes share the model but each has its own coder state, so numpy
can vectorize over thousands of them.

Block layout: three little-endian 32-bit words (the CRC-32 of the rest of the block, the id count, and the CRC-32 of
the ids as little-endian 32-bit words), then one byte per lane with its digit count, then the lanes' 32-bit digits.
"""

import struct
import zlib

import numpy as np

from barloom.errors import BarloomError
from barloom.llm.batches import sizes_to_offsets

IDS_PER_LANE = 128
MAX_ID_BITS = 20
CONTEXT_BITS = 16
CONFIDENCE_LEVELS = 4
# Order 0 quantizes the frequencies of seen ids into 2**16 slots (grains) of 2**GRAIN_BITS units. Unseen ids get one unit.
GRAINS, GRAIN_BITS = 1 << 16, 5
# Steps after which the order-0 frequencies and the mixing weights are re-estimated.
REFIT_STEPS = frozenset((1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96))
# Prior scores of orders 0, 1 and 2, and the decay factor applied to their accumulated scores at each refit.
PRIOR_CREDIT = (0.25, 0.1, 0.1)
CREDIT_KEPT = 0.125
# Maximum weight of order 1 or 2, in units. Keeps the total frequency well below the coder's minimum range.
MAX_WEIGHT = 1 << 27
# The coder's range (span) stays between 2**30 and 2**62.
SPAN_BITS, DIGIT_BITS = 30, 32


class CorruptBlockError(BarloomError):
    """Raised when a block of token ids fails checksum validation."""


class _ContextPredictor:
    """Hash table mapping each context to a tag, a predicted id (``guess``) and its majority-vote ``confidence``."""

    ENTRY_LIMIT = CONFIDENCE_LEVELS << MAX_ID_BITS

    def __init__(self):
        self._table = np.zeros(1 << CONTEXT_BITS, np.int32)

    def predict(self, context: np.ndarray) -> None:
        hashed = context * 0x61C88647
        self._slot, self._tag = (hashed.view(np.uint32) >> 32 - CONTEXT_BITS).astype(
            np.intp
        ), hashed * self.ENTRY_LIMIT
        entry = self._table[self._slot] ^ self._tag
        entry *= entry.view(np.uint32) < self.ENTRY_LIMIT
        self.guess, self.confidence = (
            entry & (1 << MAX_ID_BITS) - 1,
            entry >> MAX_ID_BITS,
        )

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Update the majority vote for every lane. If lanes share a context, the last write wins."""
        confidence = self.confidence + 2 * hit - 1
        guess = np.where(confidence > 0, self.guess, ids)
        confidence = np.minimum(np.maximum(confidence, 1), CONFIDENCE_LEVELS - 1)
        self._table[self._slot] = self._tag | confidence << MAX_ID_BITS | guess


class _AdaptiveModel:
    """Probability model used by both encoder and decoder. At each step, call ``predict`` and then ``observe``.

    The size of an id's interval is its order-0 frequency plus the weight of each order that predicted it.
    """

    def __init__(self, num_lanes: int, id_bits: int):
        self._last = self._before_last = np.zeros(num_lanes, np.int32)
        self._orders = (_ContextPredictor(), _ContextPredictor())
        self._steps = 0
        self._uncounted = []
        self._counts = np.zeros(1 << id_bits, np.int64)
        # Score per order and mixing context: that order's share of the probability assigned to recent ids.
        self._credit = np.zeros((3, 2 * CONFIDENCE_LEVELS**2))
        self._refit()

    def _refit(self) -> None:
        seen = np.flatnonzero(self._counts)
        freqs = np.maximum(self._counts[seen] * GRAINS // max(self._counts.sum(), 1), 1)
        edges = sizes_to_offsets(freqs) << GRAIN_BITS
        self._unseen_from, self._id_of_grain = int(edges[-1]), np.append(
            np.repeat(seen, freqs), 0
        ).astype(np.int32)
        self._start = np.arange(len(self._counts), dtype=np.int32) + self._unseen_from
        self._width = np.ones_like(self._start)
        self._start[seen], self._width[seen] = edges[:-1], np.diff(edges)
        self._total = self._unseen_from + len(self._counts)
        self._credit = self._credit * CREDIT_KEPT + np.array(PRIOR_CREDIT)[:, None]
        self._weight_table = np.minimum(
            self._credit[1:] / self._credit[0] * self._total, MAX_WEIGHT
        ).astype(np.int32)

    def predict(self) -> np.ndarray:
        """Predict the next id and return each lane's total frequency (the sum of all interval sizes)."""
        order_1, order_2 = self._orders
        order_1.predict(self._last)
        order_2.predict(self._before_last * 0x2545F491 + self._last)
        mix_context = 2 * (
            order_1.confidence * CONFIDENCE_LEVELS + order_2.confidence
        ) + (order_1.guess == order_2.guess)
        self._situation = mix_context.astype(np.intp)
        self._weights = [table[self._situation] for table in self._weight_table]
        self._guess_starts = [
            self._start[order.guess.astype(np.intp)] for order in self._orders
        ]
        return self._weights[0] + self._weights[1] + self._total

    def ids_at(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each target cumulative frequency."""
        (weight_1, weight_2), (start_1, start_2) = self._weights, self._guess_starts
        offset_1 = target - start_1 - weight_2 * (start_2 < start_1)
        offset_2 = target - start_2 - weight_1 * (start_1 <= start_2)
        base_target = (
            target
            - np.minimum(np.maximum(offset_1, 0), weight_1)
            - np.minimum(np.maximum(offset_2, 0), weight_2)
        )
        return np.maximum(
            self._id_of_grain.take(base_target >> GRAIN_BITS, mode="clip"),
            base_target - self._unseen_from,
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, then update the model with the ids."""
        index = ids.astype(np.intp)
        start = base_start = self._start[index]
        contributions = [self._width[index]]
        for order, weight, guess_start in zip(
            self._orders, self._weights, self._guess_starts, strict=True
        ):
            hit = (ids == order.guess).astype(np.int32)
            start = start + weight * (guess_start < base_start)
            contributions.append(weight * hit)
            order.learn(ids, hit)
        size = contributions[0] + contributions[1] + contributions[2]

        for scores, contribution in zip(self._credit, contributions, strict=True):
            scores += np.bincount(self._situation, contribution / size, len(scores))
        self._before_last, self._last, self._steps = self._last, ids, self._steps + 1
        self._uncounted.append(index)
        if self._steps in REFIT_STEPS:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._refit()
        return start, size


def _range_unit(span: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Approximate ``span // total`` from below. Float division is faster and rounds identically on every machine."""
    return (span.astype(float) / total * (1 - 2**-50)).astype(np.int64)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def encode_block(ids: np.ndarray, id_bits: int) -> bytes:
    """Encode ids below ``2**id_bits``. A good block size is about a million ids, which needs about 30 MB of memory."""
    if id_bits > MAX_ID_BITS or np.any(ids >> id_bits):
        raise ValueError(f"ids must fit in {min(id_bits, MAX_ID_BITS)} bits")
    steps = (
        np.pad(ids, (0, -len(ids) % IDS_PER_LANE))
        .reshape(-1, IDS_PER_LANE)
        .T.astype(np.int32, order="C")
    )
    lanes = steps.shape[1]
    model = _AdaptiveModel(lanes, id_bits)
    low = np.zeros(lanes, np.int64)
    span = np.full(lanes, 1 << SPAN_BITS + DIGIT_BITS)
    digits = np.zeros((IDS_PER_LANE + 1) * lanes, np.int64)
    next_digit = np.arange(lanes)
    for step_ids in steps:
        unit = _range_unit(span, model.predict())
        start, size = model.observe(step_ids)
        low, span = low + unit * start, unit * size
        renorm_lanes = np.flatnonzero(span < 1 << SPAN_BITS)
        renorm_low = low[renorm_lanes]
        write_pos = next_digit[renorm_lanes]
        digits[write_pos], next_digit[renorm_lanes] = (
            renorm_low >> SPAN_BITS,
            write_pos + lanes,
        )
        low[renorm_lanes] = (renorm_low & (1 << SPAN_BITS) - 1) << DIGIT_BITS
        span[renorm_lanes] <<= DIGIT_BITS

    digits[next_digit] = low + (1 << SPAN_BITS) - 1 >> SPAN_BITS
    sizes = next_digit // max(lanes, 1) + 1
    digits = digits.reshape(IDS_PER_LANE + 1, lanes)[: sizes.max(initial=0)]
    # Propagate the carries that were deferred during encoding.
    for pos in range(len(digits) - 1, 0, -1):
        digits[pos - 1] += digits[pos] >> DIGIT_BITS
    payload = digits.astype("<u4").T[np.arange(len(digits)) < sizes[:, None]]
    body = (
        struct.pack("<2I", len(ids), _checksum(ids))
        + sizes.astype(np.uint8).tobytes()
        + payload.tobytes()
    )
    return struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes, id_bits: int) -> np.ndarray:
    """Decode a block produced by ``encode_block``. Raises ``CorruptBlockError`` on a checksum mismatch."""
    if len(block) < 12 or block[:4] != struct.pack("<I", zlib.crc32(block[4:])):
        raise CorruptBlockError("a block's bytes do not match its checksum")
    count, checksum = struct.unpack_from("<2I", block, 4)
    lanes = -(-count // IDS_PER_LANE)
    lane_offsets = sizes_to_offsets(np.frombuffer(block, np.uint8, lanes, 12))
    digits = np.insert(
        np.frombuffer(block, "<u4", offset=12 + lanes),
        np.repeat(lane_offsets[1:], 2),
        0,
    )
    lane_starts = lane_offsets[:-1] + 2 * np.arange(lanes)
    # The decoder reads SPAN_BITS ahead, so the digits are shifted by that amount and each lane is zero-padded.
    words = digits[:-1] << SPAN_BITS | digits[1:] >> DIGIT_BITS - SPAN_BITS
    next_word = lane_starts + 1
    value = digits[lane_starts].astype(np.int64) << SPAN_BITS | words[lane_starts]

    model = _AdaptiveModel(lanes, id_bits)
    span = np.full(lanes, 1 << SPAN_BITS + DIGIT_BITS)
    steps = []
    for _ in range(IDS_PER_LANE):
        unit = _range_unit(span, model.predict())
        # value // unit is small, so rounding the float quotient and correcting it gives the exact result.
        nearest = (value.astype(float) / unit + 0.5).astype(np.int64)
        steps.append(
            model.ids_at((nearest + (value - nearest * unit >> 63)).astype(np.int32))
        )
        start, size = model.observe(steps[-1])
        value, span = value - unit * start, unit * size
        renorm_lanes = np.flatnonzero(span < 1 << SPAN_BITS)
        pos = next_word[renorm_lanes]
        value[renorm_lanes], next_word[renorm_lanes] = (
            value[renorm_lanes] << DIGIT_BITS | words.take(pos, mode="clip"),
            pos + 1,
        )
        span[renorm_lanes] <<= DIGIT_BITS
    if _checksum(ids := np.stack(steps).T.ravel()[:count]) != checksum:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return ids
