"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from earshot.llm.batches import sizes_to_offsets, concat_ranges, sum_runs

TOKEN_TYPE = np.dtype("<u4")

# Per-worker token cache limits: approximate number of distinct words, and maximum word length.
_REMEMBERED_WORDS = 600_000
_REMEMBERED_WORD_BYTES = 48
# Bytes that can end a non-ASCII UTF-8 character but never end a whitespace character.
_VISIBLE_ENDINGS = [
    *range(0x90, 0x9F),
    *range(0xA1, 0xA8),
    *range(0xAA, 0xAF),
    *range(0xB0, 0xBF),
]
# An optional space followed by Latin or Cyrillic letters: one pre-token to a byte-level tokenizer.
_SINGLE_PIECE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")


@dataclass(frozen=True)
class Encoder:
    """A tokenizer file path, which must be readable on every executor, and an end-of-document id.

    No special tokens are added. Those that appear literally in a text get the library's encoding.
    """

    path: str
    end_id: int = 0

    @classmethod
    def byte_bpe(cls, folder: str | None = None) -> "Encoder":
        """Return the 50,000-token byte-level BPE encoder in ``folder`` (default ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per text. Nulls are treated as empty."""
        ids, counts = _load_word_encoder(self.path).encode(
            texts.fill_null("").cast(pa.large_binary())
        )
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


class _CachingWordEncoder:
    """Caches token ids per distinct word while producing the same ids as tokenizing whole texts.

    Word splitting is only known to be safe for a plain byte-level tokenizer. For any other kind,
    each text is treated as a single word.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._is_plain = _is_plain_byte_level(tokenizer)
        self._is_boundary = (
            _find_safe_split_boundaries(tokenizer).ravel() & self._is_plain
        )
        # The byte-level alphabet maps unprintable bytes to code points starting at 256.
        unprintable = sorted(set(range(256)).difference(map(ord, ByteLevel.alphabet())))
        self._alphabet = {byte: 256 + i for i, byte in enumerate(unprintable)}
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = self._cut(texts)
        dict_array = words.dictionary_encode()
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = [
            self._known.get(word) or self._ask(word) for word in distinct_words
        ]
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // TOKEN_TYPE.itemsize
        )
        indices = dict_array.indices.to_numpy()
        positions = concat_ranges(
            sizes_to_offsets(token_counts)[indices], token_counts[indices]
        )
        ids = np.frombuffer(b"".join(packed_ids), np.uint32).astype(TOKEN_TYPE)[
            positions
        ]
        return ids, sum_runs(token_counts[indices], word_counts)

    def _cut(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts at safe boundaries without copying; return the words and the count per text."""
        _, offsets_buffer, data = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = data[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        raw_bytes = np.frombuffer(data, np.uint8)
        is_split = np.zeros(len(raw_bytes) + 1, bool)
        is_split[1:-1] = self._is_boundary.take(
            raw_bytes[:-1].astype(np.uint16) << 8 | raw_bytes[1:]
        )
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(word_offsets), data]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.diff(np.searchsorted(word_offsets, text_offsets))

    def _ask(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._is_plain and _SINGLE_PIECE.fullmatch(text):
            tokens = self._model.tokenize(
                word.decode("latin-1").translate(self._alphabet)
            )
            ids = [token.id for token in tokens]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if len(word) <= _REMEMBERED_WORD_BYTES:
            self._known[word] = packed_ids
        return packed_ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or token.single_word or token.content.strip().isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_boundaries(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be split without changing the token ids.

    It is safe to split between an ASCII letter and a digit or punctuation mark, and wherever
    whitespace follows a visible character.
    """
    letters = string.ascii_letters.encode()
    non_letters = (string.digits + string.punctuation).encode()
    table = np.zeros((256, 256), bool)
    table[np.ix_([*letters], [*non_letters])] = True
    table[np.ix_([*letters, *non_letters, *_VISIBLE_ENDINGS], [*b" \t\r\n"])] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = [*token.content.encode()]
        table[token_bytes[:-1], token_bytes[1:]] = False
    return table


@cache
def _load_word_encoder(path: str) -> _CachingWordEncoder:
    return _CachingWordEncoder(Tokenizer.from_file(path))
