"""Encode texts to token ids and back, encoding passages that documents share only once.

A text is cut where its own content says so: at white space after which a rolling hash of the
last characters takes a certain value.  Equal passages are therefore cut into equal chunks
wherever they stand, and a task encodes each chunk once.  A new chunk is put together from
its words, which are remembered too.

Tokens might reach over the white space where pieces are joined.  So for each combination of characters
around a join that is met for the first time, both sides are encoded together and
compared with what they give apart.  A text with a join where that differs is encoded again as a
whole, so the ids always equal those of the whole text.

Most new words are letters and perhaps some punctuation behind them.  If the tokenizer keeps runs of
letters together, the letters go straight to its model, which is several times faster than its whole way.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HASHED_CHARS = 8
CUT_EVERY = 128  # white spaces, on average
JOIN_CHARS = 24
TEXTS_AT_ONCE = 200
REMEMBERED_CHARS = 4_000_000
REMEMBERED_WORDS = 300_000
LATIN_LETTERS = [chr(c) for c in range(0x250) if chr(c).isalpha()]
# What may follow a word's letters and is looked up apart; an apostrophe may start an ending such as 's.
PUNCTUATION = '.,;:!?*#%-()[]{}"/'
TABLE_CHARS = 1024
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLANK, LINE_END = 32, 10


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def cuts(points: np.ndarray, spaces: np.ndarray) -> list[int]:
    """Those of the white spaces where the characters just before say that a chunk ends."""
    spaces = spaces[spaces >= HASHED_CHARS]
    rolling = np.zeros(len(spaces), np.uint64)
    for back in range(HASHED_CHARS, 0, -1):
        rolling = (rolling + points[spaces - back]) * MULTIPLIER
    return spaces[(rolling >> np.uint64(40)) % np.uint64(CUT_EVERY) == 0].tolist()


class ChunkEncoder:
    """Encodes texts through a bounded memory of chunks and words."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Ids are kept as the bytes of 32-bit numbers: small, and joined without a loop.
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.chars = 0
        self.joins: dict[int, bool] = {}
        # Joins that agree, by the characters around them; the last place stands for all others and stays False.
        self.agreed = np.zeros((TABLE_CHARS, 2, TABLE_CHARS), bool)
        self.tails: dict[str, bytes | None] = {"": b""}
        one, other, both = self._whole(["it", "is", "it is"])
        self.blanks_vanish = one + other == both
        self.letters = self._letters()
        known = "".join(map(chr, self.letters))
        self.plain = re.compile(f"([{known}]+)([{re.escape(PUNCTUATION)}]*)" if known else "(?!)").fullmatch

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self) -> dict[int, str]:
        """How the model spells each Latin letter, for those that stay within a run of letters."""
        normalizer, divider = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        spelt = {}
        for letter in LATIN_LETTERS if divider else ():
            text = f"x{letter}x"
            pieces = divider.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
            if len(pieces) == 1 and pieces[0][0][0] == pieces[0][0][-1] == "x":
                spelt[ord(letter)] = pieces[0][0][1:-1]
        # Words that are tokens of their own never reach the model.
        whole = any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        return spelt if self.blanks_vanish and not whole else {}

    def _tail(self, tail: str) -> bytes | None:
        """Ids of the punctuation behind a word; None if they change when letters stand before it."""
        if tail not in self.tails:
            one, other, both = self._whole(["it", tail, f"it{tail}"])
            self.tails[tail] = np.array(other, np.int32).tobytes() if one + other == both else None
        return self.tails[tail]

    def _learn_words(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        tokenize, letters, others = self.tokenizer.model.tokenize, self.letters, []
        for word in words:
            found = self.plain(word)
            if found and (tail := self._tail(found[2])) is not None:
                ids = [token.id for token in tokenize(found[1].translate(letters))]
                self.words[word] = array("i", ids).tobytes() + tail
            else:
                others.append(word)
        self.words.update(zip(others, self._apart(others)))

    def _apart(self, words: list[str]) -> list[bytes]:
        """Ids of each word; where blanks leave no trace all are encoded in one text, which is much faster."""
        if not self.blanks_vanish:
            return [np.array(ids, np.int32).tobytes() for ids in self._whole(words)]
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        first = np.array([a for a, _ in found.offsets], np.int64)
        ends = (np.searchsorted(first, starts) * 4).tolist()
        ids = np.array(found.ids, np.int32).tobytes()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, pieces: dict[str, None]) -> None:
        """Encode chunks that are not known yet, from their words."""
        new = {p: p.replace("\n", " ").split(" ") for p in pieces if p not in self.chunks}
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        self._learn_words([w for w in dict.fromkeys(chain.from_iterable(new.values())) if w not in self.words])
        for piece, parts in new.items():
            self.chunks[piece] = b"".join(map(self.words.__getitem__, parts))
            self.chars += len(piece)

    def _joins_agree(self, text: str, points: np.ndarray, spaces: np.ndarray) -> bool:
        around = np.concatenate(([BLANK], points, [BLANK])).astype(np.int64)
        near = np.minimum(around, TABLE_CHARS - 1)
        table = near[spaces], (points[spaces] == BLANK).astype(np.int64), near[spaces + 2]
        if self.agreed[table].all():
            return True
        kinds = (around[spaces] << 22) | ((points[spaces] == BLANK) << 21) | around[spaces + 2]
        agree = True
        for kind, first in zip(*(x.tolist() for x in np.unique(kinds, return_index=True))):
            if kind not in self.joins:
                at = int(spaces[first])
                left, right = text[max(0, at - JOIN_CHARS) : at], text[at + 1 : at + JOIN_CHARS]
                apart_left, apart_right, together = self._whole([left, right, left + text[at] + right])
                self.joins[kind] = apart_left + apart_right == together
            agree &= self.joins[kind]
        if agree:
            self.agreed[table] = True
            self.agreed[-1], self.agreed[:, :, -1] = False, False
        return agree

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, the same as from encoding it whole."""
        if self.chars > REMEMBERED_CHARS:
            self.chunks.clear()
            self.chars = 0
        pieces: list[list[str] | None] = []
        for text in texts:
            points = code_points(text)
            spaces = np.flatnonzero((points == BLANK) | (points == LINE_END))
            ends = cuts(points, spaces)
            agree = self._joins_agree(text, points, spaces)
            pieces.append([text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])] if agree else None)
        self._learn(dict.fromkeys(chain.from_iterable(filter(None, pieces))))
        return [
            np.array(self._whole([text])[0], np.int32)
            if parts is None
            else np.frombuffer(b"".join(map(self.chunks.__getitem__, parts)), np.int32)
            for text, parts in zip(texts, pieces)
        ]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _encoded(batches: Iterator[pd.Series], path: str) -> Iterator[list[np.ndarray]]:
    """Ids of a few texts at a time."""
    encoder = _encoder(path)
    for texts in batches:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield encoder.encode([t or "" for t in texts.iloc[at : at + TEXTS_AT_ONCE]])


def _decoded(rows: Iterable[np.ndarray], path: str) -> pd.Series:
    decode = _encoder(path).tokenizer.decode
    return pd.Series([decode(ids.tolist(), skip_special_tokens=False) for ids in rows], dtype=object)


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """Token ids of a text without special tokens added; a null text counts as empty.

    ``tokenizer_path`` names a tokenizer file that every machine can open.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in _encoded(batches, tokenizer_path):
            yield pd.Series(ids, dtype=object)

    return encoded(text)


def token_text(ids: Column, tokenizer_path: str) -> Column:
    """The text that token ids stand for, special tokens included."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return _decoded(rows, tokenizer_path)

    return decoded(ids)


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """``ids`` of a text and the ``text`` that they stand for, in one pass through one Python worker."""

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for ids in _encoded(batches, tokenizer_path):
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": _decoded(ids, tokenizer_path)})

    return both(text)
