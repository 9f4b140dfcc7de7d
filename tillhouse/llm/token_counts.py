"""Exact SentencePiece BPE token counts for every prefix of a text, computed in a single pass.

A token sequence is a valid BPE encoding if and only if every adjacent pair is one. The last token of a prefix is
therefore the unique piece ending there that forms a valid pair with the last token of the preceding text, and the
prefix has one more token than that text. Counts are not monotonic: one more character can complete a word.
Once the counts are stored, truncation and token budget queries are array lookups.
"""

import re
from array import array
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.bpe import Merge, merge_symbols
from tillhouse.llm.texts import BoundedCache, decode_utf8, list_array, map_texts

# SentencePiece represents a space with this character and treats the two as equivalent.
_SPACE_MARKER = "▁"

# No piece crosses these word boundaries, so a text's table is the concatenation of its per-word tables.
_WORD_PATTERN = re.compile(r" *[^ \n]+| +|\n+")

_MAX_RESUME_LENGTH = 32
_MAX_CACHED_PAIRS = 600_000
_NUM_CODE_POINTS = 0x110000

# Counts for this text differ if the model normalizes text, collapses whitespace, lacks byte fallback or is not BPE.
_VALIDATION_TEXT = " Unquestionably  ﬁne,\tＡ１ 2048\n\né <s> \U0001f9ff  "


def _words(texts: list[str]) -> pa.Array:
    """Split non-empty texts into `_WORD_PATTERN` matches with one vectorized pass over their bytes."""
    encoded = [text.encode() for text in texts]
    content = np.frombuffer(b"".join(encoded), np.uint8)
    is_space = content == ord(" ")
    is_newline = content == ord("\n")
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_newline[1:] != is_newline[:-1]
    )
    is_boundary[np.cumsum([*map(len, encoded)])] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


class _PrefixTables:
    """Computes prefix token counts by dynamic programming, with per-worker caches for words and token pairs."""

    def __init__(self, merges: dict[tuple, Merge], suffixes: dict[str, bool]):
        self._endings = suffixes
        self._is_encoding = BoundedCache(
            lambda tokens: tuple(merge_symbols("".join(tokens), merges.get)) == tokens
        )
        self._of_word = BoundedCache(self._word_table)

        # Arrays refer to suffixes by id. Id 0 is the empty suffix and also marks the start of a word.
        id_to_suffix = ["", *suffixes]
        suffix_to_id = {suffix: i for i, suffix in enumerate(id_to_suffix)}
        self._extended = pd.Index(
            [
                -1,
                *(suffix_to_id[s[1:]] * _NUM_CODE_POINTS + ord(s[0]) for s in suffixes),
            ]
        )
        self._lengths = np.array([*map(len, id_to_suffix)])
        self._is_piece = np.array([False, *suffixes.values()])
        self._shortened = np.array(
            [suffix_to_id[suffix[1:]] for suffix in id_to_suffix]
        )
        self._longest_token = np.arange(len(id_to_suffix))
        while (
            is_not_token := ~(self._is_piece | (self._lengths < 2))[self._longest_token]
        ).any():
            self._longest_token[is_not_token] = self._shortened[
                self._longest_token[is_not_token]
            ]

        @cache
        def is_valid_pair(pair: int) -> bool:
            left_id, right_id = divmod(pair, len(id_to_suffix))
            left = id_to_suffix[left_id] if left_id >= 0 else chr(~left_id)
            return (
                merge_symbols(left + id_to_suffix[right_id], merges.get)
                == [left, id_to_suffix[right_id]][not left :]
            )

        self._may_follow = is_valid_pair

    def __call__(self, texts: list[bytes]) -> pa.Array:
        # SentencePiece prepends a space to every non-empty text.
        prefixed = [
            " " + decode_utf8(text).replace(_SPACE_MARKER, " ") for text in texts
        ]
        words = _words(prefixed).dictionary_encode()
        text_lengths = [*map(len, prefixed)]
        tables = self._of_word.of_all(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), self._word_tables
        )
        packed = pa.array(tables, pa.large_binary()).take(words.indices).buffers()[2]
        counts = np.frombuffer(packed, np.int16, 2 * sum(text_lengths))[::2].astype(
            np.int32
        )
        for text_counts in np.split(counts, np.cumsum(text_lengths[:-1], dtype=int)):
            text_counts.cumsum(out=text_counts)
            text_counts[0] = 0
        return list_array(counts, text_lengths)

    def _word_tables(self, words: list[str]) -> list[bytes]:
        """Compute `_word_table` for a batch of words, processing one character position of all words per step."""
        if self._may_follow.cache_info().currsize > _MAX_CACHED_PAIRS:
            self._may_follow.cache_clear()
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        word_lengths = np.array([*map(len, words)])
        starts = word_lengths.cumsum() - word_lengths
        last_ids = self._longest_tokens(
            code_points, np.arange(len(code_points)) - starts.repeat(word_lengths)
        )
        counts = np.zeros(len(code_points), np.int64)
        table = np.empty((len(code_points), 2), np.int16)
        for position in range(word_lengths.max()):
            pending = ends = starts[word_lengths > position] + position
            while len(pending := pending[self._lengths[last_ids[pending]] > 1]):
                lengths = self._lengths[last_ids[pending]]
                # A character that is not a known suffix has no id, so use the bitwise complement of its code point.
                prev_ids = np.where(
                    last_ids[pending - lengths],
                    last_ids[pending - lengths],
                    ~code_points[pending - lengths],
                )
                pairs = (
                    np.where(lengths > position, 0, prev_ids) * len(self._lengths)
                    + last_ids[pending]
                )
                pending = pending[
                    ~np.fromiter(
                        map(self._may_follow, pairs.tolist()), bool, len(pairs)
                    )
                ]
                last_ids[pending] = self._longest_token[
                    self._shortened[last_ids[pending]]
                ]
            lengths = np.maximum(self._lengths[last_ids[ends]], 1)
            utf8_lengths = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points[ends], "right"
            )
            num_tokens = np.where(self._is_piece[last_ids[ends]], 1, utf8_lengths)
            counts[ends] = (
                np.where(lengths > position, 0, counts[ends - lengths]) + num_tokens
            )
            table[ends, 0], table[ends, 1] = (
                counts[ends] - (counts[ends - 1] if position else 0),
                lengths,
            )
        packed = table.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                [*(starts * table[0].nbytes).tolist(), len(packed)]
            )
        ]

    def _longest_tokens(
        self, code_points: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece ending at each position of a word, falling back to the character."""
        suffix_ids = np.zeros(len(code_points), np.int64)
        active = np.arange(len(code_points))
        for offset in range(self._lengths.max()):
            active = active[positions[active] >= offset]
            next_ids = self._extended.get_indexer(
                suffix_ids[active] * _NUM_CODE_POINTS + code_points[active - offset]
            )
            active = active[next_ids > 0]
            suffix_ids[active] = next_ids[next_ids > 0]
        return self._longest_token[suffix_ids]

    def _word_table(self, word: str) -> bytes:
        """Return a packed (token count delta, last token length) pair for each character of a word.

        Used for long words, which are too rare to benefit from vectorization. Resumes from a cached prefix's table.
        """
        suffixes = self._endings
        is_encoding = self._is_encoding
        table = array("h")
        for end in range(min(len(word) - 1, _MAX_RESUME_LENGTH), 0, -1):
            if cached := self._of_word.get(word[:end]):
                table.frombytes(cached)
                break
        for end in range(len(table) // 2 + 1, len(word) + 1):
            # Unless a longer piece matches, the last character is one token, or one per byte if it is not a piece.
            entry = (
                1 if suffixes.get(word[end - 1]) else len(word[end - 1].encode()),
                1,
            )
            for start in range(end - 2, -1, -1):
                suffix = word[start:end]
                is_piece = suffixes.get(suffix)
                if is_piece is None:
                    break
                if not is_piece:
                    continue
                if is_encoding[
                    (
                        (word[start - table[2 * start - 1] : start], suffix)
                        if start
                        else (suffix,)
                    )
                ]:
                    entry = (1 - sum(table[2 * start :: 2]), end - start)
                    break
            table.extend(entry)
        return table.tobytes()


class _Vocabulary:
    """The broadcast vocabulary. Python workers reuse it across tasks, which keeps the `_PrefixTables` caches warm."""

    def __init__(self, merges: dict[tuple, Merge], suffixes: dict[str, bool]):
        self._merges, self._endings = merges, suffixes

    @cached_property
    def programme(self) -> _PrefixTables:
        return _PrefixTables(self._merges, self._endings)


class TokenCounter:
    """Counts tokens using a broadcast SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, spark: SparkSession, path: str):
        model = SentencePieceProcessor(model_file=path)
        ranks = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        splits = [
            (piece[:i], piece[i:]) for piece in ranks for i in range(1, len(piece))
        ]
        merges = {
            (left, right): (ranks[left + right], left + right)
            for left, right in splits
            if all(part in ranks or len(part) == 1 for part in (left, right))
        }
        # Map every suffix of a piece to whether it is itself a piece.
        suffixes = {right: False for _, right in splits} | dict.fromkeys(ranks, True)

        expected = [
            len(model.encode(_VALIDATION_TEXT[:end]))
            for end in range(len(_VALIDATION_TEXT) + 1)
        ]
        (actual,) = _PrefixTables(merges, suffixes)(
            [_VALIDATION_TEXT.encode()]
        ).to_pylist()
        if actual != expected or not all(map(_WORD_PATTERN.fullmatch, ranks)):
            raise ValueError(
                f"{path} is not a word-bound BPE model with byte fallback and without normalization"
            )
        self._vocabulary = spark.sparkContext.broadcast(_Vocabulary(merges, suffixes))

    def prefix_counts(self, text: Column | str) -> Column:
        """Return an array<int> whose element n (0-based) is the token count of the first n characters encoded alone.

        A null or empty text returns [0]. BOS and EOS tokens are not counted, and their strings are treated as text.
        """
        vocabulary = self._vocabulary
        return map_texts(text, lambda: vocabulary.value.programme, "array<int>")


def total_tokens(prefix_counts: Column | str) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_counts, -1).cast("bigint")


def tokens_in_prefix(prefix_counts: Column | str, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most `max_chars` characters."""
    position = F.least(
        F.greatest(F.lit(max_chars), F.lit(0)), F.size(prefix_counts) - 1
    )
    return F.get(prefix_counts, position.cast("int")).cast("bigint")


def longest_prefix(prefix_counts: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a token budget, or null if the budget is negative."""
    fits = F.transform(prefix_counts, lambda count: count <= budget)
    from_end = F.when(total_tokens(prefix_counts) <= budget, 1).otherwise(
        F.array_position(F.reverse(fits), True)
    )
    return F.when(F.lit(budget) >= 0, F.size(prefix_counts) - from_end)
