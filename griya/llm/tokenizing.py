"""A common interface to public tokenizers: the bytes of each token, and the token ids of a space-prefixed text.

A tokenizer holds the content of its vocabulary file, so executors need no copy of that file.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from griya.llm.texts import lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_CACHE_BYTES = 1 << 23

EncodeFn = Callable[[Sequence[str]], list[list[int]]]

_WORD_BATCH_SIZE = 4_096
_SPACE = ord(" ")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Tokenizer:
    """A serializable tokenizer. ``load(content)`` returns a function that encodes space-prefixed texts to token ids.

    ``spellings`` maps each id to its bytes. ``word_by_word`` is true if no token crosses the space before a word.
    """

    content: bytes
    load: Callable[[bytes], EncodeFn]
    spellings: pa.BinaryArray
    word_by_word: bool

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.spellings).to_numpy()

    @property
    def id_type(self) -> np.dtype:
        """The smallest integer type that holds every token id."""
        return np.min_scalar_type(len(self.spellings) - 1)


def read_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Read a byte-level BPE ``*.json`` or a SentencePiece ``*.model`` from ``folder`` (default ``$TOKENIZER_DIR``).

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """
    builders = {
        ".json": _build_byte_level_tokenizer,
        ".model": _build_sentencepiece_tokenizer,
    }
    path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if path.suffix not in builders:
        raise ValueError(f"{name} is neither of {', '.join(builders)}.")
    return builders[path.suffix](path.read_bytes())


def _build_byte_level_tokenizer(content: bytes) -> Tokenizer:
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (config["decoder"] or {}).get("type") != "ByteLevel" or model.get(
        "end_of_word_suffix"
    ):
        raise ValueError("The entries of this vocabulary do not stand for plain bytes.")
    # The vocabulary maps visible Latin-1 bytes to themselves, and the rest, in order, to code points from U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(visible_bytes)), start=256)
    )
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in model["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    token_bytes = pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
    return Tokenizer(content, _load_byte_level, token_bytes, splits_words and is_plain)


def _load_byte_level(content: bytes) -> EncodeFn:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _build_sentencepiece_tokenizer(content: bytes) -> Tokenizer:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [
        processor.id_to_piece(token_id).replace("\u2581", " ")
        for token_id in range(processor.get_piece_size())
    ]
    token_bytes = [
        bytes.fromhex(piece[3:5]) if processor.is_byte(i) else piece.encode()
        for i, piece in enumerate(pieces)
    ]
    spans_words = any(re.search("[^ ] ", piece) for piece in pieces)
    return Tokenizer(
        content,
        _load_sentencepiece,
        pa.array(token_bytes, pa.binary()),
        not spans_words,
    )


def _load_sentencepiece(content: bytes) -> EncodeFn:
    """Return an encode function that strips the leading space, since SentencePiece adds its own."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode([text[1:] for text in texts], num_threads=1)


class Encoder:
    """Encodes the same texts with several tokenizers, which are loaded lazily.

    If all tokenizers support it, texts are encoded word by word. The first ``remembered_bytes`` of distinct
    words are cached, which quickly covers all the frequent ones.
    """

    def __init__(
        self, *members: Tokenizer, remembered_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        self._members = members
        self._remembered_bytes = remembered_bytes
        self._known: pa.RecordBatch | None = None

    @cached_property
    def _loaded(self) -> list[EncodeFn]:
        return [tokenizer.load(tokenizer.content) for tokenizer in self._members]

    def encode(self, texts: Sequence[bytes | None]) -> list[list[np.ndarray]]:
        """Prefix each text with a space and return its token ids, grouped by tokenizer.

        A text gets no ids from any tokenizer if it is null or empty, or fails to round-trip through any one of them.
        """
        word_by_word = all(tokenizer.word_by_word for tokenizer in self._members)
        words, text_offsets = _split_words(
            [b" " + text if text else b"" for text in texts], word_by_word
        )
        word_dict = words.dictionary_encode()
        is_lossy, *id_columns = (
            self._entries(word_dict.dictionary)
            .drop_columns("word")
            .take(word_dict.indices)
            .columns
        )
        invalid_mask = (
            np.diff(np.searchsorted(np.flatnonzero(is_lossy), text_offsets)) > 0
        )
        split_ids = (
            np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]])
            for ids in id_columns
        )
        return [
            [
                ids[:0] if is_invalid else ids
                for ids, is_invalid in zip(text_ids, invalid_mask)
            ]
            for text_ids in split_ids
        ]

    def _entries(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Look up or encode the distinct ``words``, returning each with a round-trip failure flag and ids per tokenizer."""
        cache = self._encoded(words[:0]) if self._known is None else self._known
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_batches = [
            self._encoded(misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        ]
        if cache["word"].nbytes < self._remembered_bytes:
            self._known = pa.concat_batches([cache, *new_batches])
        entries = pa.concat_batches([hits, *new_batches])
        return entries.take(pc.index_in(words, entries["word"]))

    def _encoded(self, words: pa.BinaryArray) -> pa.RecordBatch:
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        columns = {"word": words, "misspelt": np.zeros(len(words), bool)}
        for index, (tokenizer, encode) in enumerate(zip(self._members, self._loaded)):
            ids = pa.array(
                encode(strings), pa.list_(pa.from_numpy_dtype(tokenizer.id_type))
            )
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    ids.offsets, tokenizer.spellings.take(ids.values)
                ),
                b"",
            )
            columns["misspelt"] |= np.asarray(pc.not_equal(decoded, words))
            columns[f"ids_{index}"] = ids
        return pa.record_batch(columns)


def _split_words(
    texts: Sequence[bytes], word_by_word: bool
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the segments of the texts and the index of each text's first segment.

    With ``word_by_word``, split before every single space not followed by whitespace; otherwise keep texts whole.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = lengths_to_offsets([len(text) for text in texts])
    is_start = np.zeros(len(data) + 1, bool)
    if word_by_word:
        is_start[1:-2] = (
            (data[:-2] != _SPACE) & (data[1:-1] == _SPACE) & (data[2:] > _SPACE)
        )
        for lead_byte in _WHITESPACE_LEAD_BYTES:
            is_start[1:-2] &= data[2:] != lead_byte
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words, np.searchsorted(offsets, bounds)
