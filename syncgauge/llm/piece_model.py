"""An array-backed SentencePiece BPE model and an encoder based on lattice edge relaxation.

The encoder builds a suffix array over the text of a batch. A binary search for each piece finds the
range of its occurrences, which form the lattice edges. The edges are sorted by position and relaxed.

BPE scores are merge priorities and are not additive, so the highest-scoring path is not the BPE
encoding. The encoding is instead the unique path on which every adjacent pair is *compatible*:
running BPE on their concatenated text yields the same two pieces (Berglund and van der Merwe, 2023).
An edge therefore relaxes its end position if it is compatible with the piece that reached its start.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from syncgauge.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    expand_ranges,
    lengths_to_offsets,
    group_indices_by_key,
    sliding_uint64_view,
)
from syncgauge.llm.texts import Texts, encode_by_word, to_id_list_array

# SentencePiece encodes a space as this character, and treats this character in input as a space.
SPACE_MARKER = "▁"

_NO_MERGE_SCORE = np.float32(-np.inf)
_INDEX_BYTES = 2**17
_CACHE_BITS = 20

# Detects unsupported models: other model types and normalisations encode this text differently.
_PROBE_TEXT = (
    "  Unbelievably  ﬁne: 1234 naïve\ttokenizations,\n東京 🦆 interrelationships "
)


class PieceModel(NamedTuple):
    """The vocabulary and merge tables of a BPE model.

    `pieces` is indexed by id and uses plain spaces; a byte piece holds its byte and a control piece
    is empty. `searched` lists the pieces reachable by merging, and `byte_ids` the fallback id for
    each byte. `joins` holds the mergeable pairs (left id * size + right id, sorted) and
    `join_scores` their scores. When a piece is encoded in isolation, merge step n has the score
    `step_scores[id, n]`, and the first and last symbols before it are `firsts[id, n]` and
    `lasts[id, n]`.
    """

    pieces: Texts
    searched: np.ndarray
    byte_ids: np.ndarray
    joins: np.ndarray
    join_scores: np.ndarray
    step_scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.firsts)

    def stand(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible.

        Replays the merges of both pieces by score and checks that no merge across their boundary
        takes priority.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        scores = self.step_scores.ravel()
        max_steps = self.step_scores.shape[1]
        left, right = left * max_steps, right * max_steps
        while len(pending):
            boundary_pair = self.lasts.take(left).astype(
                np.int64
            ) * self.size + self.firsts.take(right)
            merge_idx = np.searchsorted(self.joins[:-1], boundary_pair)
            boundary_score = np.where(
                self.joins[merge_idx] == boundary_pair,
                self.join_scores[merge_idx],
                _NO_MERGE_SCORE,
            )
            # Ties between merge scores go to the leftmost merge.
            left_score = scores[left]
            right_score = scores[right]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            compatible[pending[merges_across]] = False
            active = ~merges_across & (
                np.maximum(left_score, right_score) > _NO_MERGE_SCORE
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return compatible

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        flat_ids = ids.flatten()
        if flat_ids.null_count or not np.all(
            (flat_ids.to_numpy() >= 0) & (flat_ids.to_numpy() < self.size)
        ):
            raise ValueError(f"ids must lie from 0 to {self.size - 1}")
        data, piece_offsets = Texts.of(self.pieces.to_arrow().take(flat_ids))
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
        return Texts(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        ).to_arrow()


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalisation; raise `ValueError` for others."""
    processor = SentencePieceProcessor(model_file=path)
    piece_bytes = []
    byte_ids = np.full(256, -1)
    vocab = {}
    for piece_id, name in enumerate(processor.id_to_piece(list(range(len(processor))))):
        if name.startswith("<") and processor.is_byte(piece_id):
            piece_bytes.append(bytes([int(name[1:-1], 16)]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            piece_bytes.append(b"")
        else:
            vocab[name.replace(SPACE_MARKER, " ")] = piece_id
            piece_bytes.append(name.replace(SPACE_MARKER, " ").encode())
    scores = dict(zip(vocab, processor.get_score(list(vocab.values()))))
    if byte_ids.min() < 0 or any(" " in piece.lstrip(" ") for piece in vocab):
        raise ValueError(
            "the model must have byte fallback, and no piece that spans words"
        )

    merges = sorted(
        (vocab[piece[:split]] * len(piece_bytes) + vocab[piece[split:]], score)
        for piece, score in scores.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    )
    shape = len(piece_bytes), max(map(len, vocab))
    firsts = np.broadcast_to(np.arange(shape[0], dtype=np.int32)[:, None], shape).copy()
    lasts = firsts.copy()
    step_scores = np.full(shape, _NO_MERGE_SCORE)
    reachable_ids = []
    for piece, piece_id in sorted(vocab.items()):
        steps = _trace_merges(piece, scores)
        if len(steps) == len(piece) - 1:
            reachable_ids.append(piece_id)
            for step, (score, first, last) in enumerate(steps):
                step_scores[piece_id, step] = score
                firsts[piece_id, step], lasts[piece_id, step] = (
                    vocab[first],
                    vocab[last],
                )

    merge_pairs, merge_scores = zip(*merges)
    tables = (
        np.array(merge_pairs),
        np.array(merge_scores, np.float32),
        step_scores,
        firsts,
        lasts,
    )
    model = PieceModel(
        Texts.of(pa.array(piece_bytes)), np.array(reachable_ids), byte_ids, *tables
    )
    if PieceEncoder(model).encode(Texts.of(pa.array([_PROBE_TEXT])))[
        0
    ].as_py() != processor.encode(_PROBE_TEXT):
        raise ValueError(
            "the model must be a BPE model that does not normalise its text"
        )
    return model


class PieceEncoder:
    """Encodes batches of texts, caching the results of recent pair compatibility checks."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._lengths = np.diff(model.pieces.offsets)
        self._piece_words = sliding_uint64_view(model.pieces.data)
        self._judged = np.full(2**_CACHE_BITS, -1)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode texts as piece ids. They must be valid UTF-8 and not contain `SPACE_MARKER`."""
        non_empty = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][non_empty], ord(" "))
        word_starts = data == ord(" ")
        word_starts[1:] &= data[:-1] != ord(" ")
        prefixed = Texts(data, texts.offsets + lengths_to_offsets(non_empty))
        return encode_by_word(prefixed, word_starts, self._encode_words, _INDEX_BYTES)

    def _encode_words(self, words: Texts) -> pa.ListArray:
        starts, pieces = self._edges(words)
        ends = starts + self._lengths[pieces]
        size = len(words.data) + 1
        # Positions that no edge spans are cut points on every path, so the segments between them
        # are relaxed in parallel, in order of distance from the segment start.
        span_deltas = np.bincount(starts + 1, minlength=size) - np.bincount(
            ends, minlength=size
        )
        is_cut = np.cumsum(span_deltas) == 0
        cuts = np.flatnonzero(is_cut)
        depth = np.arange(size) - cuts[np.cumsum(is_cut) - 1]

        # Byte pieces never merge, so one serves as a sentinel for the text before a segment.
        incoming_piece = np.zeros(size, np.int64)
        sentinel = self._model.byte_ids[0]
        for _, edges in group_indices_by_key(depth[ends - 1]):
            positions = starts[edges]
            candidates = pieces[edges]
            compatible = self._stand(
                np.where(is_cut[positions], sentinel, incoming_piece[positions]),
                candidates,
            )
            incoming_piece[ends[edges[compatible]]] = candidates[compatible]

        on_path = np.zeros(size, bool)
        positions = cuts[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[incoming_piece[positions]]
            positions = positions[~is_cut[positions]]
        return to_id_list_array(
            incoming_piece[on_path], np.cumsum(on_path)[words.offsets]
        )

    def _edges(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every occurrence of a piece within a word."""
        model = self._model
        text = sliding_uint64_view(words.data)
        # Sort suffixes by their first eight bytes. The few longer pieces are fully verified below.
        sort_keys = text[:-1].byteswap()
        suffixes = np.argsort(sort_keys)
        sort_keys = sort_keys[suffixes]
        masks = BYTE_PREFIX_MASKS[np.minimum(self._lengths[model.searched], 8)]
        prefixes = self._piece_words[model.pieces.offsets[model.searched]] & masks
        low = np.searchsorted(sort_keys, prefixes.byteswap())
        high = np.searchsorted(sort_keys, (prefixes | ~masks).byteswap(), "right")
        range_idx, range_offsets = expand_ranges(high - low)
        starts = suffixes[low[range_idx] + range_offsets]
        pieces = model.searched[range_idx]

        lengths = self._lengths[pieces]
        is_match = (
            starts + lengths
            <= np.repeat(words.offsets[1:], np.diff(words.offsets))[starts]
        )
        long_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, lengths.max(initial=0), 8):
            long_idx = long_idx[is_match[long_idx] & (lengths[long_idx] > offset)]
            expected = self._piece_words[
                model.pieces.offsets[pieces[long_idx]] + offset
            ]
            diff_bits = text[starts[long_idx] + offset] ^ expected
            is_match[long_idx] = (
                diff_bits & BYTE_PREFIX_MASKS[np.minimum(lengths[long_idx] - offset, 8)]
                == 0
            )
        starts = starts[is_match]
        pieces = pieces[is_match]

        # Use byte fallback for characters at which no piece starts.
        has_piece = np.zeros(len(words.data), bool)
        has_piece[starts] = True
        is_lead_byte = words.data & 0xC0 != 0x80
        unknown = np.flatnonzero(~has_piece[is_lead_byte][np.cumsum(is_lead_byte) - 1])
        return np.append(starts, unknown), np.append(
            pieces, model.byte_ids[words.data[unknown]]
        )

    def _stand(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call `PieceModel.stand` through a direct-mapped cache of `2 * pair + result` entries."""
        pairs = left * self._model.size + right
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._judged[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, pair_codes = np.unique(pairs[misses], return_inverse=True)
            compatible = self._model.stand(*np.divmod(new_pairs, self._model.size))
            entries[misses] = self._judged[slots[misses]] = (
                2 * new_pairs + compatible
            )[pair_codes]
        return entries & 1 > 0


def _trace_merges(piece: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Run BPE on a piece; return each merge's score and the first and last symbols before it."""
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        if (best := max(pair_scores)) == -np.inf:
            break
        steps.append((best, symbols[0], symbols[-1]))
        idx = pair_scores.index(best)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return steps
