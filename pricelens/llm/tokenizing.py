"""Token ids for batches of texts, from a file of the ``tokenizers`` library."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricelens.llm.arrays import mix64, lengths_to_offsets, concat_ranges, text_bytes

_WORDS_PER_PIECE = 256
_MAX_REMEMBERED_WORDS = 1_000_000
_MAX_REMEMBERED_IDS = 6_000_000
# The characters before which a text is cut into words.
_SEPARATORS = " \n,."
# Latin, Greek or Cyrillic letters after at most one blank, which a byte-level tokenizer never splits before merging.
_UNSPLIT_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{3A3}-\x{3CE}\x{400}-\x{481}]+$"
_UNSPLIT_WORDS_PER_PIECE = 32
# No UTF-8 text has this byte, so it can pad a word or stand between two.
_PAD_BYTE = 0xFF

# The key of a word is its bytes, padded. Words that fill a whole key are not looked up.
_KEY_BYTES = 32
_PADDINGS = (
    np.triu(np.ones((_KEY_BYTES + 1, _KEY_BYTES), np.uint8)) * np.uint8(_PAD_BYTE)
).view(np.uint64)
_KEY_WEIGHTS = mix64(np.arange(_KEY_BYTES // 8)) | np.uint64(1)
_SLOT_BITS = 22


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        return file.read()


class Encoder:
    """Gives the ids that the tokenizer gives with ``add_special_tokens=False``.

    No token of a plain byte-level tokenizer reaches from a visible character into white space, or from a letter
    into punctuation. Texts can be cut there, and each distinct word is tokenized once, which is several times
    faster. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, and every further thread would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        parsed = json.loads(definition)
        self._token_bytes = _token_lengths(parsed)
        if self._token_bytes is None:
            self.highest_id = max(self._tokenizer.get_vocab().values())
            return
        self.highest_id = len(self._token_bytes) - 1
        self._merger = (
            Tokenizer(self._tokenizer.model) if _is_merge_only_bpe(parsed) else None
        )
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each. Null counts as empty."""
        if self._token_bytes is None:
            encoded = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded).astype(np.uint32), np.array(
                [len(ids) for ids in encoded]
            )
        data, offsets = text_bytes(texts)
        is_cut = _safe_split_mask(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        ids, bounds = self._memory.ids_of(self._numbers(data, cuts))
        return ids, np.diff(bounds[np.searchsorted(cuts, offsets)])

    def _numbers(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The number under which each word is remembered. New ones are tokenized."""
        self._memory.make_room()
        numbers = self._memory.find(data, cuts)
        if len(missing := np.flatnonzero(numbers == 0)):
            new = _split_at(data, cuts).take(missing).dictionary_encode()
            is_unsplit = np.asarray(
                pc.match_substring_regex(new.dictionary, _UNSPLIT_WORD)
            ) & bool(self._merger)
            added = np.zeros(len(is_unsplit), numbers.dtype)
            for chosen, tokenize in (
                (is_unsplit, self._merged),
                (~is_unsplit, self._tokenized),
            ):
                if len(words := new.dictionary.filter(chosen)):
                    added[chosen] = self._memory.add(words, *tokenize(words))
            numbers[missing] = added[new.indices.to_numpy()]
        return numbers

    def _tokenized(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and the end of each word's. Words are kept apart where a token could span two."""
        data, offsets = text_bytes(words)
        is_apart = ~_safe_split_mask(data)[offsets]
        is_apart[::_WORDS_PER_PIECE] = True
        ids = _encode_pieces(
            self._tokenizer, _split_at(data, offsets[is_apart]).to_pylist()
        )
        return ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:]) + 1

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that need no splitting. They go straight to the tokenizer's model, which costs less."""
        data, offsets = text_bytes(words)
        text = (
            _byte_characters()[np.insert(data, offsets[1:], _PAD_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets[:-1] + np.arange(len(words)))[
            ::_UNSPLIT_WORDS_PER_PIECE
        ].tolist()
        ids = _encode_pieces(
            self._merger,
            [text[start:end] for start, end in pairwise([*starts, len(text)])],
        )
        is_filler = ids == self._merger.token_to_id(chr(_PAD_BYTE))
        return ids[~is_filler], np.flatnonzero(is_filler) - np.arange(len(words))


class _WordCache:
    """The ids of words by their numbers, from 1. A search takes the same time however many words there are.

    Each hash slot names the last word that fell into it, and a word is found only if all its bytes agree.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = _PADDINGS[:1].copy()
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(2, np.int64)
        self._next = 1

    def make_room(self) -> None:
        """Forget the later half of a full memory. The common words are among those that were met first."""
        if (
            self._next > _MAX_REMEMBERED_WORDS
            or self._bounds[self._next] > _MAX_REMEMBERED_IDS
        ):
            fitting = (
                np.searchsorted(
                    self._bounds[: self._next + 1], _MAX_REMEMBERED_IDS // 2, "right"
                )
                - 1
            )
            self._next = min(_MAX_REMEMBERED_WORDS // 2 + 1, int(fitting))
            self._slots[self._slots >= self._next] = 0

    def find(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The number of each word between two cuts; 0 if it is not remembered."""
        keys = _word_keys(data, cuts)
        numbers = self._slots.take(_hash_slots(keys))
        # The four flags of a key are read as one number.
        differs = (self._keys.take(numbers, axis=0) != keys).view(np.uint32).ravel()
        return numbers * ((differs == 0) & (np.diff(cuts) < _KEY_BYTES))

    def add(self, words: pa.Array, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Remember words with their ids, and return their numbers."""
        keys = _word_keys(*text_bytes(words))
        first = self._next
        n_ids = self._bounds[self._next]
        self._keys = _append_to_buffer(self._keys, first, keys)
        self._ids = _append_to_buffer(self._ids, n_ids, ids)
        self._bounds = _append_to_buffer(self._bounds, first + 1, n_ids + ends)
        self._next += len(words)
        self._slots[_hash_slots(keys)] = numbers = np.arange(first, self._next)
        return numbers

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in a row, and the offsets that bound each word's."""
        starts = self._bounds.take(numbers)
        n_ids = self._bounds[1:].take(numbers) - starts
        return self._ids.take(concat_ranges(starts, n_ids)), lengths_to_offsets(n_ids)


def _word_keys(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    bytes_from = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = bytes_from[cuts[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys |= _PADDINGS.take(np.diff(cuts), axis=0, mode="clip")
    return keys


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys @ _KEY_WEIGHTS) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _append_to_buffer(
    buffer: np.ndarray, n_used: int, values: np.ndarray
) -> np.ndarray:
    """The buffer with the values after its used rows. It doubles when it is full, so it is seldom copied."""
    if (end := n_used + len(values)) > len(buffer):
        used = buffer[:n_used]
        buffer = np.empty((2 * end, *buffer.shape[1:]), buffer.dtype)
        buffer[:n_used] = used
    buffer[n_used:end] = values
    return buffer


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0]
        for piece in pieces
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _byte_characters() -> np.ndarray:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100."""
    codes = np.arange(256, dtype="<u2")
    is_invisible = (
        (codes <= 0x20) | ((codes >= 0x7F) & (codes <= 0xA0)) | (codes == 0xAD)
    )
    codes[is_invisible] = 256 + np.arange(is_invisible.sum())
    return codes


def _is_merge_only_bpe(definition: dict) -> bool:
    """Whether a plain byte-level BPE makes the ids of a run of letters by merges alone, and never merges the filler."""
    model = definition["model"]
    filler = chr(_PAD_BYTE)
    return (
        not model.get("ignore_merges")
        and [token for token in model["vocab"] if filler in token] == [filler]
        and not any(token["content"].isalpha() for token in definition["added_tokens"])
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """For each position in UTF-8 text, the end included, whether cutting there surely leaves all tokens as they are."""
    earlier, before, here, after = (
        data[step : max(len(data) - 3 + step, 0)] for step in range(4)
    )
    # Visible are printable ASCII and U+00C0 to U+07FF, which their first byte tells.
    follows_visible = (before - np.uint8(0x21) < 0x5E) | (
        earlier - np.uint8(0xC3) < 0x1D
    )
    ends_line = follows_visible & (here == ord("\n"))
    is_punctuation = _is_letter(before) & ((here == ord(",")) | (here == ord(".")))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[2:-2] = (follows_visible & (here == ord(" "))) | ends_line | is_punctuation
    is_cut[3:-1] |= ends_line & _is_letter(after)
    return is_cut


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def _split_at(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )


def _token_lengths(definition: dict) -> np.ndarray | None:
    """The bytes of text that each id stands for, if the tokenizer is a plain byte-level BPE."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_plain = (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(set(token["content"]) & set(_SEPARATORS) for token in added)
    )
    if not is_plain:
        return None
    by_id = {number: len(token) for token, number in model["vocab"].items()}
    by_id |= {token["id"]: len(token["content"].encode()) for token in added}
    lengths = np.zeros(max(by_id) + 1, np.int64)
    lengths[list(by_id)] = list(by_id.values())
    return lengths
