"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is a text's encoding if and only if every adjacent pair is *compatible*, meaning
that encoding their concatenation returns the same two pieces. Every prefix of a word therefore has
one possible last piece. An Aho-Corasick automaton finds the candidate pieces ending at each
position, the compatibility check selects one, and backtracking recovers the ids. No merges are
applied to the input text, and encoding runs in linear time.
"""

import re
import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.llm.batches import BoundedCache, with_batch_columns

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD = re.compile(" *[^ ]+| +")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model_path: str, add_bos_eos: bool = True
) -> DataFrame:
    """Encode `text`, adding the columns `ids` (little-endian uint32 token ids) and `n_tokens`.

    With `add_bos_eos`, both include the BOS and EOS tokens, and a null or empty text yields only
    those two. Each row is encoded independently and without truncation, regardless of other columns.
    """
    model = load_model(model_path)
    bos, eos = (_pack_ids([i]) * add_bos_eos for i in (model.begin_id, model.end_id))

    def encode(texts: pa.Array) -> tuple[list, list]:
        ids = [bos + model.encode(text) + eos for text in texts.to_pylist()]
        return ids, [len(row) // 4 for row in ids]

    return with_batch_columns(docs, encode, "ids binary, n_tokens long")


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a new `decoded` column. Null ids decode to an empty string."""
    model = load_model(model_path)

    def decode(ids: pa.Array) -> list[list]:
        return [[model.decode(row) for row in ids.to_pylist()]]

    return with_batch_columns(
        df, decode, "decoded string", F.coalesce("ids", F.lit(b""))
    )


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A BPE vocabulary with space markers replaced by spaces. Lookup tables are built per task."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown: tuple[int, str]
    begin_id: int
    end_id: int
    size: int

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Pieces never span words, so ids are cached per word."""
        words = _WORD.findall(" " + text.replace(SPACE_MARKER, " ")) if text else []
        return b"".join(map(self._word_ids.__getitem__, words))

    def decode(self, encoded: bytes) -> str:
        """Decode packed token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.frombuffer(encoded, "<u4")
        surfaces = self._surfaces[ids].tolist()
        first_index = next((i for i, surface in enumerate(surfaces) if surface), None)
        if first_index is not None and ids[first_index] not in (
            self.unknown[0],
            self.byte_ids[ord(" ")],
        ):
            surfaces[first_index] = surfaces[first_index].removeprefix(b" ")
        boundaries = np.flatnonzero((ids == self.begin_id) | (ids == self.end_id))
        segments = (
            b"".join(surfaces[start:end])
            for start, end in pairwise([0, *boundaries, None])
        )
        text = "".join(segment.decode(errors="surrogateescape") for segment in segments)
        return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)

    def last_pieces(self, word: str) -> list[str]:
        """Return the last piece for each prefix length, or "" after an unknown character."""
        last_piece = [""] * (len(word) + 1)
        compatible = self._compatible
        for end, piece in self._automaton.iter(word):
            end += 1
            if not last_piece[end] and compatible[last_piece[end - len(piece)], piece]:
                last_piece[end] = piece
        return last_piece

    def _encode_word(self, word: str) -> bytes:
        last_piece, end, reversed_ids = self.last_pieces(word), len(word), []
        while end:
            if piece := last_piece[end]:
                reversed_ids.append(self.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                reversed_ids.extend(
                    self.byte_ids[byte] for byte in reversed(word[end].encode())
                )
        return _pack_ids(reversed_ids[::-1])

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        The highest-scoring merge is applied first, with ties broken by leftmost position.
        """
        left_history, right_history = (self._histories[piece] for piece in pair)
        if right_history[-1][0] != pair[1]:
            return False
        left_step = right_step = 0
        while pair[0]:
            _, left_symbol, left_score = left_history[left_step]
            right_symbol, _, right_score = right_history[right_step]
            boundary_score = self.scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                break
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1
        return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on one piece and return (first symbol, last symbol, next merge score) per step."""
        symbols, history = list(piece) or [""], []
        while True:
            scores = [self.scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _surfaces(self) -> np.ndarray:
        surfaces = np.full(self.size, b"", object)
        for piece, piece_id in [*self.ids.items(), self.unknown[::-1]]:
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        return surfaces

    @cached_property
    def _word_ids(self) -> BoundedCache:
        return BoundedCache(self._encode_word)

    @cached_property
    def _compatible(self) -> BoundedCache:
        return BoundedCache(self._are_compatible)

    @cached_property
    def _histories(self) -> BoundedCache:
        return BoundedCache(self._history)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def load_model(path: str) -> PieceModel:
    """Load a BPE model, rejecting any that lacks byte fallback or normalizes more than spaces."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = {
        processor.id_to_piece(i).replace(SPACE_MARKER, " "): i
        for i in range(len(processor))
        if not any(is_reserved(i) for is_reserved in reserved_checks)
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " A\t\N{LATIN SMALL LIGATURE FI}  "
    if (
        processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER)
        or not all(map(processor.is_byte, byte_ids))
        or not all(_WORD.fullmatch(piece) and set(piece) <= ids.keys() for piece in ids)
    ):
        raise ValueError(
            f"{path} must keep text as it is, split at spaces and fall back on bytes"
        )
    scores = {piece: processor.get_score(i) for piece, i in ids.items()}
    unknown = processor.unk_id(), processor.decode([processor.unk_id()])
    return PieceModel(
        ids,
        scores,
        byte_ids,
        unknown,
        processor.bos_id(),
        processor.eos_id(),
        len(processor),
    )
