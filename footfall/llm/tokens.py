"""Token ids of whole texts with a byte-level BPE vocabulary, found fast where words repeat.

The vocabulary splits a text at word borders before it merges bytes, so a text's ids are those of its
words in a row. Texts are cut at borders that hold in every case; each distinct word of a batch is
looked up among the words met before, and only new ones are handed to the tokenizer. A text that holds
a special token's own string is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A blank before any other character starts a word.
_BLANK = re.compile(r"(?= \S)")
#: Inside such a word: before punctuation after a letter or digit, and on both sides of a single line break.
_PARTS = re.compile(r"(?<=[^\W_])(?=[^\w\s'])|(?<=\S)(?=\n)|(?<=\S\n)(?=\S)")
#: Words kept for later batches, and the longest of them.
_MOST_WORDS, _LONGEST = 1_000_000, 64


class Encoder:
    """Encodes batches of texts; keeps the ids of up to a million words between batches."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(texts, " ")
        bounds, distinct = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        found, places = distinct.dictionary.to_pylist(), distinct.indices.to_numpy().astype(np.int64)
        # White space after a blank belongs to it; texts with such blanks are cut one by one.
        spaced = np.fromiter((not w or w[0].isspace() for w in found), bool, len(found))[places]
        spaced[bounds[:-1]] = False
        odd = set((np.searchsorted(bounds, np.flatnonzero(spaced), "right") - 1).tolist())
        firsts = [found[k] for k in places[bounds[:-1]]]  # the only ones without a blank before them
        places[bounds[:-1]] = len(found) + np.arange(len(firsts))
        ids = self._of_words([" " + w for w in found] + firsts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        values = np.frombuffer(b"".join(ids), "<u4")
        counts = sizes[places]
        ends = np.cumsum(counts)
        flat = values[np.repeat(starts[places] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[bounds]
        result = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for row in odd:
            result[row] = np.frombuffer(b"".join(self._of_words(_BLANK.split(texts[row].as_py()))), "<u4")
        for token in self.special:
            for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                result[row] = np.frombuffer(self._ids([texts[int(row)].as_py()])[0], "<u4")
        return result

    def _of_words(self, words: list[str]) -> list[bytes]:
        known = self.known
        missing = [w for w in words if w not in known]
        parts = {w: _PARTS.split(w) for w in missing if not w[1:].isalpha()}
        new = {p for ps in parts.values() for p in ps if p not in known}
        new = list(new.union(w for w in missing if w not in parts))
        found = dict(zip(new, self._ids(new), strict=True))
        for w, ps in parts.items():
            if len(ps) > 1:
                found[w] = b"".join([found.get(p) or known.get(p, b"") for p in ps])
        ids = [known.get(w) or found.get(w, b"") for w in words]
        if len(known) < _MOST_WORDS:
            known.update((w, i) for w, i in found.items() if len(w) <= _LONGEST)
        return ids


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a tokenizer file's content; a Python worker keeps it for its later tasks."""
    return Encoder(vocabulary)
