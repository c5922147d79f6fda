"""Token ids of texts, by a tokenizer file in the format of the ``tokenizers`` library.

The tokenizers used here drop white space, so a text's ids are its words' ids one after another.
Words repeat far more often than texts do: each worker keeps the ids of the words it has met and
asks the tokenizer only for new ones. Its memory is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Words whose ids a worker keeps, and twice as many at times. Half a million of them take about 200 MB.
KNOWN = 400_000
#: Texts split into words at a time, and new words given to the tokenizer at a time.
TEXTS, NEW = 1024, 20_000
#: A word of letters, punctuation behind it, or both. The vocabularies keep the two apart.
PLAIN = re.compile(r"([a-zà-öø-ÿß]*)([!#$%&*,.:;?]*)")


def split_words(text: str) -> list[bytes]:
    """The words of a text; in lower case if all its letters have one lower-case form."""
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text.encode().split()
    return text.lower().encode().split()


class WordEncoder:
    """Encodes texts with a lower-casing word vocabulary, for which white space only separates words."""

    def __init__(self, definition: str, keep: int = KNOWN):
        self.keep = keep
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a word
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the vocabulary doesn't mark the ends of words")
        self.last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn(self, words: set[bytes]) -> None:
        met = words & self.older.keys()
        self.known.update((w, self.older[w]) for w in met)
        whole, joined = set(), []
        for word in words - met:
            if not (found := PLAIN.fullmatch(word.decode())):
                self.known[word] = self._ids(word.decode()).tobytes()
            elif found[1] and found[2]:
                joined.append((word, found[1].encode(), found[2].encode()))
                whole.update(joined[-1][1:])
            else:
                whole.add(word)
        for part in batched(whole - self.known.keys(), NEW):
            ids = self._ids(b" ".join(part).decode())
            ends = ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.known.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        self.known.update((word, self.known[stem] + self.known[rest]) for word, stem, rest in joined)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null or blank text."""
        for part in batched(texts, TEXTS):
            if len(self.known) > self.keep:
                # Words that are still in use move on from the older store, the others are forgotten.
                self.older, self.known = self.known, {}
            split = [split_words(t or "") for t in part]
            self._learn({w for words in split for w in words if w not in self.known})
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype)


@lru_cache(maxsize=1)
def encoder(definition: str, keep: int = KNOWN) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(definition, keep)


def share_definition(docs: DataFrame, tokenizer_path: str):
    """The tokenizer file's content as a broadcast variable, so that only the driver needs the file."""
    return docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))


def binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())
