"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and stores its own checksums, so it decodes independently.
Its ids are split into lanes of consecutive ids. Each lane has its own range coder; all lanes
advance in lockstep and update a shared model, which lets NumPy code thousands of ids per step.
Only integer arithmetic is used, so decoding is deterministic across platforms.

Layout, little-endian::

    "TKB1" | id count u32 | alphabet size u32 | crc32 of the ids u32
    words per lane, u16 each | the lanes' code words, u32 each | crc32 of all preceding bytes u32
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from stowline.llm.arrays import lengths_to_offsets, concat_ranges
from stowline.llm.tokens import ID_TYPE

MAX_ALPHABET = 1 << 19

_MAGIC = b"TKB1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_LANE = 1024
_WORD_BITS = 32
_WORD = 1 << _WORD_BITS
_WEIGHT_BITS = 8
_TOTAL_WEIGHT = 1 << _WEIGHT_BITS
_ORDER_2_BITS = 18
# Steps after which the order-0 frequencies and mixing weights are recomputed from the counts.
_REFRESH_STEPS = {1, 2, 4, 8, 16, 32, 64, 128, 256, 512}


class CorruptBlock(ValueError):
    """Raised when a block's bytes or decoded ids do not match their checksum."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a block. All ids must be below ``MAX_ALPHABET``."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"ids must be below {MAX_ALPHABET}")
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = _ContextMixer(alphabet_size, n_lanes)
    encoder = _RangeEncoder(n_lanes, n_steps)
    for row in ids_by_step:
        model.predict()
        encoder.put(*model.observe(row.astype(np.int32)), model.total_bits)
    block = (
        _HEADER.pack(_MAGIC, len(ids), alphabet_size, zlib.crc32(ids))
        + encoder.finish()
    )
    return block + _CHECKSUM.pack(zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlock`` if validation fails."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlock("the block's bytes do not match their checksum")
    _, n_ids, alphabet_size, ids_checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(n_ids)
    model = _ContextMixer(alphabet_size, n_lanes)
    decoder = _RangeDecoder(n_lanes, body[_HEADER.size :])
    ids_by_step = np.empty((n_steps, n_lanes), ID_TYPE)
    for row in ids_by_step:
        model.predict()
        row[:] = decoded = model.id_at(decoder.peek(model.total_bits))
        decoder.take(*model.observe(decoded))
    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


class _NextIdPredictor:
    """Maps each context to a predicted next id and a confidence from 0 to 3.

    A hit adds 2 to the confidence and a miss subtracts 1; if it drops below 0, the id is replaced.
    When several lanes update the same context in one step, the last lane's write is kept.
    """

    def __init__(self, n_contexts: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.expected, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the contexts used by the last prediction and return the per-lane hit mask."""
        hit = (self.expected == ids).astype(np.int32)
        confidence = np.minimum(self.confidence + 3 * hit - 1, 3)
        replace_mask = confidence >> 31
        retained_entries = (self._entries & ~3 | confidence) & ~replace_mask
        self._table[self._contexts] = retained_entries | (ids << 2) & replace_mask
        return hit


class _ContextMixer:
    """Models each lane's next id as ``w0 * frequency(id) + w1 * [id = e1] + w2 * [id = e2]``.

    ``frequency`` is the order-0 model; ``e1`` and ``e2`` are the order-1 and order-2 predictions.
    The weight set is selected by the two confidences and by whether the predictions agree. Each
    set adapts to how often each order was correct when that set was selected.
    """

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._frequency_bits = max((alphabet_size - 1).bit_length() + 4, 12)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.zeros(alphabet_size, np.int64)
        self._order_1 = _NextIdPredictor(alphabet_size)
        self._order_2 = _NextIdPredictor(1 << _ORDER_2_BITS)
        self._wins = np.ones((32, 3), np.int64)
        self._last = self._before_last = np.zeros(n_lanes, np.int32)
        self._step = 0
        self._new_ids = []
        self._new_wins = []
        self._refresh()

    def predict(self) -> None:
        """Compute the mixture distribution of each lane's next id."""
        context_hash = (self._before_last * 0x2545F491 + self._last * 0x61C88647) >> 14
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(context_hash & ((1 << _ORDER_2_BITS) - 1))
        agree = (order_1.expected == order_2.expected).astype(np.int32)
        self._situation = order_1.confidence + 4 * order_2.confidence + 16 * agree
        weights = self._weights.take(self._situation)
        w1 = weights >> _WEIGHT_BITS
        w2 = weights & (_TOTAL_WEIGHT - 1)
        self._mix = (
            _TOTAL_WEIGHT - w1 - w2,
            w1 << self._frequency_bits,
            w2 << self._frequency_bits,
        )

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``targets``.

        The extra probability mass of both predicted ids is subtracted before the order-0 lookup.
        """
        (w0, w1, w2), e1, e2 = self._mix, self._order_1.expected, self._order_2.expected
        offset_1 = targets - w0 * self._below.take(e1) - w2 * (e2 < e1)
        offset_2 = targets - w0 * self._below.take(e2) - w1 * (e1 <= e2)
        extra_mass = np.minimum(np.maximum(offset_1, 0), w1) + np.minimum(
            np.maximum(offset_2, 0), w2
        )
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = np.repeat(ids, self._frequency)
        slots = (targets - extra_mass).view(np.uint32) // w0.view(np.uint32)
        return self._owners.take(slots).astype(np.int32)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's predicted interval, and update the model."""
        (w0, w1, w2), e1, e2 = self._mix, self._order_1.expected, self._order_2.expected
        hit_1 = self._order_1.learn(ids)
        hit_2 = self._order_2.learn(ids)
        index = ids.astype(np.intp)
        start = w0 * self._below.take(index) + w1 * (e1 < ids) + w2 * (e2 < ids)
        size = w0 * self._frequency.take(index) + w1 * hit_1 + w2 * hit_2
        self._before_last, self._last = self._last, ids
        self._step += 1
        if self._step <= max(_REFRESH_STEPS):
            self._new_ids.append(index)
            self._new_wins.append(3 * self._situation + np.maximum(hit_1, 2 * hit_2))
        if self._step in _REFRESH_STEPS:
            self._refresh()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _refresh(self) -> None:
        """Recompute frequencies and weights from the counts. Every id keeps a nonzero frequency."""
        for totals, pending in (self._counts, self._new_ids), (
            self._wins.ravel(),
            self._new_wins,
        ):
            if pending:
                totals += np.bincount(np.concatenate(pending), minlength=len(totals))
                pending.clear()
        free_slots = (1 << self._frequency_bits) - 1 - len(self._counts)
        smoothed = 16 * self._counts + 1
        self._frequency = (1 + smoothed * free_slots // smoothed.sum()).astype(np.int32)
        self._below, self._owners = (
            lengths_to_offsets(self._frequency).astype(np.int32),
            None,
        )
        _, w1, w2 = self._wins.T * (_TOTAL_WEIGHT - 1) // self._wins.sum(axis=1)
        self._weights = (w1 << _WEIGHT_BITS | w2).astype(np.int32)


class _RangeEncoder:
    """Runs one 64-bit range encoder per lane.

    Carries accumulate in the upper 32 bits of each output word and are propagated by ``finish``.
    """

    def __init__(self, n_lanes: int, n_steps: int) -> None:
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = ~self._low
        self._words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
        self._first = np.arange(n_lanes) * (n_steps + 2)
        self._next = self._first.copy()

    def put(self, start: np.ndarray, size: np.ndarray, total_bits: int) -> None:
        unit = self._range >> total_bits
        increment = unit * start
        self._low += increment
        self._words[self._next[self._low < increment] - 1] += 1
        self._range = unit * size
        self._shift(np.flatnonzero(self._range < _WORD))

    def finish(self) -> bytes:
        for _ in range(2):
            self._shift(np.arange(len(self._low)))
        word_counts = self._next - self._first
        words = self._words[concat_ranges(self._first, word_counts)]
        while len(carry_indices := np.flatnonzero(words >= _WORD)):
            words[carry_indices] -= _WORD
            words[carry_indices - 1] += 1
        return word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        write_pos = self._next[lanes]
        self._words[write_pos] = low >> _WORD_BITS
        self._low[lanes], self._next[lanes] = low << _WORD_BITS, write_pos + 1
        self._range[lanes] <<= _WORD_BITS


class _RangeDecoder:
    """Decodes ``_RangeEncoder`` output. Each lane's code is an offset from its lower bound."""

    def __init__(self, n_lanes: int, payload: bytes) -> None:
        word_counts = np.frombuffer(payload, "<u2", n_lanes)
        self._words = np.frombuffer(payload, "<u4", offset=word_counts.nbytes)
        offsets = lengths_to_offsets(word_counts)[:-1]
        self._code = (
            self._words[offsets].astype(np.uint64) << _WORD_BITS
            | self._words[offsets + 1]
        )
        self._range = ~np.zeros(n_lanes, np.uint64)
        self._next = offsets + 2

    def peek(self, total_bits: int) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._code // self._unit).astype(np.int32)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * size
        lanes = np.flatnonzero(self._range < _WORD)
        read_pos = self._next[lanes]
        self._code[lanes] = self._code[lanes] << _WORD_BITS | self._words[read_pos]
        self._range[lanes] <<= _WORD_BITS
        self._next[lanes] = read_pos + 1
