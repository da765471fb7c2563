"""Token ids of whole texts, by a file of the `tokenizers` library."""

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docgrid.llm.batches import from_bytes, start_offsets, to_bytes

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 16 << 20

_PIECES_PER_CALL = 64
# The bytes that begin a white space character outside ASCII, among others.
_MULTIBYTE_SPACE_LEAD_BYTES = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)


def _splits_like_gpt2(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    plain = (
        splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not settings["normalizer"]
    )
    return splitter.get("type") == "ByteLevel" and plain


def _find_safe_split_points(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mark bytes before which the GPT-2 pattern splits, whatever surrounds them.

    It does so before the last white space ahead of other text, after that too unless it is a blank,
    and between a letter and a character that is none.
    """
    is_space = (data == 32) | (data - 9 < 5)
    is_letter = (data | 32) - 97 < 26
    continues_solid = (data > 32) & ~np.isin(
        data, _MULTIBYTE_SPACE_LEAD_BYTES, kind="sort"
    )
    continues_solid[start_offsets(sizes)[sizes > 0]] = False
    last_space = is_space[:-1] & continues_solid[1:]
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = last_space
    cuts[1:] |= last_space & (data[:-1] != 32) | is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 128
    )
    return cuts


class Encoder:
    """Encodes texts without adding special tokens.

    With a byte-level tokenizer it cuts texts where the tokenizer would split them anyway, and encodes each
    distinct piece once. The ids are the same, at a fraction of the cost.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _splits_like_gpt2(json.loads(definition))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._token_bytes[number] = len(
                token.encode() if token in self._added else token
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        if not self._by_pieces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            return np.concatenate(ids), np.array([len(part) for part in ids])
        data, sizes = to_bytes(texts)
        cuts = _find_safe_split_points(data, sizes)
        for token in self._added:
            cuts &= ~np.repeat(
                pc.match_substring(texts, token).to_numpy(zero_copy_only=False), sizes
            )
        cuts[start_offsets(sizes)[sizes > 0]] = True
        starts = np.flatnonzero(cuts)
        id_bytes, piece_sizes = to_bytes(
            self._look_up(from_bytes(data, np.diff(starts, append=len(data))))
        )
        ends = np.append(0, np.cumsum(piece_sizes))[
            np.searchsorted(starts, np.cumsum(sizes))
        ]
        return id_bytes.view(ID_TYPE), np.diff(ends, prepend=0) // ID_TYPE.itemsize

    def _forget(self) -> None:
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece as bytes. Only pieces that are not remembered reach the tokenizer."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        coded = pieces.dictionary_encode()
        # Asking which known pieces occur here, and not the other way round, keeps the hash table small.
        occurring = pc.index_in(self._known_pieces, coded.dictionary)
        places = np.full(len(coded.dictionary), -1)
        places[occurring.drop_null().to_numpy()] = pc.indices_nonzero(
            occurring.is_valid()
        ).to_numpy()
        new = coded.dictionary.filter(places < 0)
        places[places < 0] = len(self._known_pieces) + np.arange(len(new))
        self._known_pieces = pa.concat_arrays([self._known_pieces, new])
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode_pieces(new)])
        return self._known_ids.take(places).take(coded.indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Every token spells whole bytes, which tells where one piece's ids end and the next one's begin."""
        words = pieces.cast(pa.string())
        numbers = array("I")
        for first in range(0, len(words), _PIECES_PER_CALL):
            some = [
                words[first : first + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            ]
            [encoding] = self._tokenizer.encode_batch_fast(
                some, is_pretokenized=True, add_special_tokens=False
            )
            numbers.extend(encoding.ids)
        ids = np.array(numbers, ID_TYPE)
        sizes = pc.binary_length(pieces).to_numpy()
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        return from_bytes(ids, np.diff(ends, prepend=0))
