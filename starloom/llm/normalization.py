"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import concat_ranges
from starloom.llm.words import SPACE

SPACE_MARK = "\u2581".encode()

# Field numbers of the model file's protocol buffer messages, and the piece type of user-defined symbols.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def without_normalization(model: bytes) -> bytes:
    """Return the model configured for already normalised text. Appended protobuf fields override earlier ones."""
    settings = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _ADD_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER << 3 | 2, len(settings)]) + settings


@dataclass(frozen=True)
class CharacterMap:
    """Compiled rewrite rules: a double-array trie whose leaves point to null-terminated replacement strings."""

    units: np.ndarray
    replacements: np.ndarray
    terminators: np.ndarray
    protected: re.Pattern | None

    @classmethod
    def parse(cls, charsmap: bytes, symbols: list[bytes]) -> CharacterMap:
        """Parse a precompiled character map. ``symbols`` are the user-defined pieces, which are never rewritten."""
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        replacements = np.frombuffer(charsmap[trie_end:], np.uint8)
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        protected = re.compile(b"(?=(" + symbol_pattern + b"))") if symbols else None
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        return cls(units, replacements, np.flatnonzero(replacements == 0), protected)

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        units = self.units[nodes]
        return nodes ^ (units >> 10 << ((units & 0x200) >> 6))

    def _longest_rules(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and replacement offset per start, by vectorised trie lookup."""
        lengths = np.zeros_like(starts)
        targets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = self._children(np.zeros_like(starts))
        depth = 0
        while len(active):
            labels = source[starts[active] + depth]
            has_child = (self.units[nodes ^ labels] & 0x800000FF == labels) & (
                labels != 0
            )
            active = active[has_child]
            child_nodes = (nodes ^ labels)[has_child]
            depth = depth + 1
            nodes = self._children(child_nodes)
            has_leaf = self.units[child_nodes] & 0x100 > 0
            lengths[active[has_leaf]], targets[active[has_leaf]] = (
                depth,
                self.units[nodes[has_leaf]] & 0x7FFFFFFF,
            )
            in_bounds = starts[active] + depth < len(source)
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        return lengths, targets

    def rewrite(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the rules left to right. Return the output bytes, and each step's source offset and output length."""
        match_lengths, targets = self._longest_rules(source, starts)
        has_rule = match_lengths > 0
        sizes = np.diff(starts, append=len(source))
        sizes[has_rule] = (
            self.terminators[np.searchsorted(self.terminators, targets[has_rule])]
            - targets[has_rule]
        )
        for match in (
            self.protected.finditer(source.tobytes()) if self.protected else ()
        ):
            index = np.searchsorted(starts, match.start())
            match_lengths[index] = sizes[index] = len(match[1])
            has_rule[index] = False
        keep_mask = np.ones(len(starts), dtype=bool)
        next_indices = np.searchsorted(starts, starts + match_lengths)
        for index in np.flatnonzero(next_indices > np.arange(len(starts)) + 1).tolist():
            if keep_mask[index]:
                keep_mask[index + 1 : next_indices[index]] = False
        sizes, is_replaced = sizes[keep_mask], np.repeat(
            has_rule[keep_mask], sizes[keep_mask]
        )
        offsets = concat_ranges(np.where(has_rule, targets, starts)[keep_mask], sizes)
        data = np.empty(len(offsets), dtype=np.uint8)
        data[is_replaced], data[~is_replaced] = (
            self.replacements[offsets[is_replaced]],
            source[offsets[~is_replaced]],
        )
        return data, starts[keep_mask], sizes


@dataclass(frozen=True)
class Normalizer:
    character_map: CharacterMap | None
    add_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    space: bytes

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        fields = list(_iter_protobuf_fields(model))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        character_map = None
        if charsmap := normalizer_spec.get(_CHARACTER_MAP):
            pieces = (
                dict(_iter_protobuf_fields(value))
                for number, value in fields
                if number == _PIECE
            )
            symbols = [
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ]
            character_map = CharacterMap.parse(charsmap, symbols)
        return cls(
            character_map,
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            space=SPACE_MARK if normalizer_spec.get(_ESCAPE_SPACES, True) else b" ",
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and the source offset of each of its bytes, plus an end offset."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        if self.character_map:
            data, starts, sizes = self.character_map.rewrite(data, starts)
        else:
            sizes = np.append(starts[1:], len(data))[: len(starts)] - starts
        offsets = np.repeat(starts.astype(np.int32), sizes)
        is_space = data == SPACE
        if self.squeeze_spaces:
            starts = np.setdiff1d(
                starts,
                offsets[is_space & np.repeat(sizes == 1, sizes)],
                assume_unique=True,
            )
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            data = data[keep_mask]
            offsets = offsets[keep_mask]
            is_space = is_space[keep_mask]
        if not len(starts):
            return b"", np.zeros(1, dtype=np.int32)

        space_len, end = len(self.space), len(text)
        output = data.tobytes().replace(b" ", self.space)
        offsets = np.repeat(offsets, 1 + (space_len - 1) * is_space)
        lpad, rpad = (
            (0, space_len * self.add_space)
            if self.space_as_suffix
            else (space_len * self.add_space, 0)
        )
        output = self.space[:lpad] + output
        offsets = np.concatenate([np.full(lpad, starts[0], np.int32), offsets])
        size = len(output)
        while self.squeeze_spaces and output.endswith(self.space, 0, size):
            size -= space_len
            end = offsets[size]
        return output[:size] + self.space[:rpad], np.concatenate(
            [offsets[:size], np.full(rpad + 1, end, np.int32)]
        )
