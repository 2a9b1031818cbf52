"""Byte-pair encoding (BPE) using a depth-first traversal of a trie of distinct words.

Dropping the last token of an encoding gives the encoding of the remaining prefix. The last token of each prefix
therefore determines all encodings, and can be derived from the last tokens of shorter prefixes. The traversal
computes it once per trie node and reuses it for all words that share the prefix.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termcast.functions.numbers import ColumnOrName, as_column
from termcast.llm.batches import lengths_to_offsets, map_slices
from termcast.llm.columns import utf8_bytes
from termcast.sources import files

# The supported normalizer and pre-tokenizer settings, as they appear in a tokenizer JSON file.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {
    **{chr(byte): byte for byte in _PRINTABLE},
    **dict(zip(map(chr, count(0x100)), sorted(set(range(256)) - set(_PRINTABLE)))),
}

# Offset added to the last byte of a word to form a distinct end-of-word symbol.
_WORD_END = 256

TEXT_BYTES_PER_TRIE = 2**21
REMEMBERED_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 100
_ID_BYTES = array("i").itemsize


class BpeTokenizer:
    """Spark tokenizer that matches the `tokenizers` library for lowercasing BPE models with an end-of-word suffix.

    Special tokens are recognized in the input but never added, and there is no truncation or padding. The
    vocabulary is broadcast, and no shuffle is needed. Null, empty and blank texts produce no tokens.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Load a tokenizer JSON file from a local path or a URI that Spark can read."""
        config = files.read_json(
            spark, path if "://" in path else f"file://{os.path.abspath(path)}"
        )
        if config is None:
            raise FileNotFoundError(f"Missing tokenizer file: {path}")
        self._tables = spark.sparkContext.broadcast(_build_codec_tables(config))

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode the full text as an array of token ids."""
        return self._converted(utf8_bytes(text), Codec.encode, "array<int>")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Map token ids to their vocabulary strings and join them with spaces, skipping null and unknown ids."""
        ids = F.coalesce(as_column(token_ids), F.array())
        return self._converted(ids, Codec.decode, "string")

    def encode_and_decode(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of `token_ids` and their `decoded` text, computed in a single UDF call."""

        def round_trip(codec: Codec, texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

        return self._converted(
            utf8_bytes(text), round_trip, "token_ids array<int>, decoded string"
        )

    def _converted(
        self,
        values: Column,
        codec_fn: Callable[["Codec", pa.Array], pa.Array],
        ddl: str,
    ) -> Column:
        broadcast_tables = self._tables

        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(**broadcast_tables.value)
            return (codec_fn(codec, batch) for batch in batches)

        return map_slices(values, apply_codec, ddl, TEXT_BYTES_PER_TRIE)


def _build_codec_tables(config: dict) -> dict:
    """Build the keyword arguments for `Codec`. Raise ValueError if it cannot reproduce this tokenizer's output."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if not (
        model["type"] == "BPE"
        and (suffix := model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and config["decoder"] is None
        and not any(
            token["normalized"] or token["single_word"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE with word ends and without a decoder is supported"
        )

    vocab = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {token_id: token for token, token_id in {**vocab, **specials}.items()}
    characters = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
    vocab_size = max(id_to_token) + 1
    lengths = [1] * vocab_size
    right_parts = [None] * vocab_size
    merges = [{} for _ in range(vocab_size)]
    prev_id = -1
    for pair in model["merges"]:
        pair = pair.split(" ") if isinstance(pair, str) else pair
        left = vocab[pair[0]]
        right = vocab[pair[1]]
        merged_id = vocab["".join(pair)]
        if merged_id <= max(prev_id, left, right):
            raise ValueError(
                "Each merge must make a new token from earlier ones, and ids must follow the merges"
            )
        lengths[merged_id], right_parts[merged_id] = (
            lengths[left] + lengths[right],
            right,
        )
        merges[right][left] = prev_id = merged_id
    return {
        "symbols": [
            vocab[character + ending]
            for ending in ("", suffix)
            for character in characters
        ],
        "lengths": lengths,
        "right_parts": right_parts,
        "merges": merges,
        "specials": specials,
        "spellings": pa.array(
            [id_to_token.get(token_id) for token_id in range(vocab_size)], pa.string()
        ),
        "text_rules": json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        ),
    }


class Codec:
    """Per-task BPE encoder and decoder. Token ids follow merge order, so a lower id has higher merge priority.

    Args:
        symbols: token id of each byte, followed by the token id of each end-of-word byte.
        lengths: length of each token in bytes.
        right_parts: right-hand token of the merge that produces each token.
        merges: `merges[right][left]` is the token produced by merging the pair.
    """

    def __init__(
        self,
        symbols: list[int],
        lengths: list[int],
        right_parts: list[int | None],
        merges: list[dict[int, int]],
        specials: dict[str, int],
        spellings: pa.Array,
        text_rules: str,
    ) -> None:
        self._symbols = symbols
        self._lengths = lengths
        self._right_parts = right_parts
        self._merges = merges
        self._spellings = spellings
        self._special_ids = {
            token.encode(): array("i", [token_id]).tobytes()
            for token, token_id in specials.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._around_specials = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        ).split
        self._splitter = _PreTokenizer(text_rules)
        self._forget()

    def _forget(self) -> None:
        self._ids_of_piece, self._ids_of_word, self._remembered_bytes = (
            dict(self._special_ids),
            {},
            0,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, caching the pieces between whitespace and special tokens, since no word spans either."""
        if self._remembered_bytes > REMEMBERED_BYTES:
            self._forget()
        piece_cache = self._ids_of_piece
        word_cache = self._ids_of_word
        pieces_per_text = [
            b" ".join(self._around_specials(text)).split() for text in texts.to_pylist()
        ]
        new_pieces = list(set().union(*pieces_per_text).difference(piece_cache))
        words_per_piece = list(map(self._splitter.words, new_pieces))
        new_words = self._walk(
            _build_trie(set().union(*words_per_piece).difference(word_cache))
        )
        word_cache.update(new_words)
        new_ids = [b"".join(map(word_cache.get, words)) for words in words_per_piece]
        piece_cache.update(zip(new_pieces, new_ids))
        self._remembered_bytes += sum(map(len, chain(new_pieces, new_words, new_ids)))
        self._remembered_bytes += _BYTES_PER_ENTRY * (len(new_pieces) + len(new_words))

        encoded = [b"".join(map(piece_cache.get, pieces)) for pieces in pieces_per_text]
        offsets = lengths_to_offsets([len(ids) // _ID_BYTES for ids in encoded])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), dtype=np.intc)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_prefix_counts = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_prefix_counts[
            lengths_to_offsets(token_ids.value_lengths().to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    def _walk(self, trie: dict) -> dict[bytes, bytes]:
        """Return the packed token ids of each word in the trie.

        `last_tokens[n]` is the last token of the first n bytes on the current path. Each new symbol starts as its
        own token. Until it merges left, the preceding bytes are encoded independently of it, so its left neighbor
        is each successively longer right part of their last token. It merges with the first such neighbor whose
        merge rule applies before that neighbor is consumed by another merge.
        """
        symbols = self._symbols
        lengths = self._lengths
        right_parts = self._right_parts
        merges = self._merges
        encoded, vocab_size = {}, len(lengths)
        last_tokens = [None]
        stack = list(zip(repeat(1), trie.items()))
        while stack:
            start_depth, (first_symbol, child) = stack.pop()
            is_leaf = type(child) is bytes
            edge = (
                (*child[start_depth - 1 : -1], child[-1] + _WORD_END)
                if is_leaf
                else (first_symbol,)
            )
            del last_tokens[start_depth:]
            for depth, symbol in enumerate(edge, start_depth):
                candidate = symbols[symbol]
                while candidate is not None:
                    token = candidate
                    candidate = None
                    rank_limit = vocab_size
                    neighbor = last_tokens[depth - lengths[token]]
                    left_merges = merges[token]
                    while neighbor is not None:
                        if (
                            neighbor in left_merges
                            and left_merges[neighbor] < rank_limit
                        ):
                            candidate = left_merges[neighbor]
                        neighbor, rank_limit = right_parts[neighbor], neighbor
                last_tokens.append(token)
            if is_leaf:
                reversed_ids = [token]
                while depth := depth - lengths[token]:
                    reversed_ids.append(token := last_tokens[depth])
                encoded[child] = array("i", reversed_ids[::-1]).tobytes()
            else:
                stack += zip(repeat(start_depth + 1), child.items())
        return encoded


def _build_trie(distinct_words: Iterable[bytes]) -> dict:
    """Build a trie of nested dicts keyed by symbol. Each word is stored as a leaf once its prefix is unique."""
    root: dict = {}
    for word in distinct_words:
        node = root
        for depth, symbol in enumerate((*word[:-1], word[-1] + _WORD_END), start=1):
            if (child := node.setdefault(symbol, word)) is word:
                break
            if type(child) is bytes:
                child = node[symbol] = {
                    child[depth] + _WORD_END * (depth + 1 == len(child)): child
                }
            node = child
    return root


class _PreTokenizer:
    """Normalizes a piece of text and splits it into words.

    Latin text takes a fast path. Other scripts fall back to the tokenizer's own slower normalizer and
    pre-tokenizer, because their letter classes and composition rules depend on the Unicode version.
    """

    # Lowest UTF-8 lead byte for code points U+0240 and above.
    _BEYOND_LATIN = 0xC9

    def __init__(self, text_rules: str) -> None:
        tokenizer = Tokenizer.from_str(text_rules)
        self._normalize = tokenizer.normalizer.normalize_str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._latin_words = regex.compile(WORD_PATTERN).findall

    def words(self, piece: bytes) -> tuple[bytes, ...]:
        if piece.isalpha():
            return (piece if piece.islower() else piece.lower(),)
        text = piece.decode(errors="replace")
        if piece.isascii() or max(piece) < self._BEYOND_LATIN:
            text = text.lower()
            return (
                (text.encode(),)
                if text.isalpha()
                else tuple(map(str.encode, self._latin_words(text)))
            )
        return tuple(
            bytes(map(_CHAR_TO_BYTE.get, word))
            for word, _ in self._cut(self._normalize(text))
        )
