"""Subword ids of a fixed vocabulary for many words at once.

The vocabulary file belongs to the ``tokenizers`` library.  Its vocabulary has word ends and
drops white space, so the ids of a text are those of its words in turn, and each distinct
word of a batch needs to be encoded once.  Words of ASCII and Latin letters are merged by
``tiktoken``, which is several times faster and gives the same ids; all others go through
the tokenizer itself.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Parts of a lower-cased word that are encoded apart; a line break ends each word.
_PARTS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-ɏ]+|[0-9]|\n|[^a-z0-9ß-ɏ\\s]+")

# First bytes of U+00C0 to U+023F, bytes that continue a character, and visible ASCII.
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(0x21, 0x7F), *range(0x80, 0xC0), *range(0xC3, 0xC9)]] = True
# Two bytes in a row that need the tokenizer: the signs for times and divide, I with a dot
# (lower case has two characters), and the start of a special token's name.
_ODD = [(0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0), (0x3C, 0x7C)]


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(1)
def encoder(vocabulary: str) -> "Subwords":
    """The encoder of a vocabulary, kept for the next batches of a Python worker."""
    return Subwords(vocabulary)


class Subwords:
    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.slow = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        special = {t["id"] for t in spec["added_tokens"]}
        # The vocabulary writes bytes as visible characters: those that are visible as they
        # are, the others from U+0100 on in order.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in visible}
        byte |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(visible)))}
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            if number not in special:
                end = token.endswith("</w>")
                ranks[bytes(byte[c] for c in (token[:-4] if end else token)) + b"\1" * end] = number
        self.fast = tiktoken.Encoding("words", pat_str="[^\1]*\1", mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n\1"]

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given words one after another, and the first position of each word."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        odd = ~_PLAIN[data]
        for a, b in _ODD:
            odd[:-1] |= (data[:-1] == a) & (data[1:] == b)
        before = np.concatenate([[0], np.cumsum(odd)])
        slow = before[ends] > before[starts]
        raw = data.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist(), slow.tolist()))
        text = b"\n".join([b"" if s else raw[a:b] for a, b, s in spans]).decode().lower()
        ids = np.array(self.fast.encode_ordinary("\1".join(_PARTS.findall(text + "\n")) + "\1"), np.int64)
        breaks = np.flatnonzero(ids == self.line_break)
        counts = np.diff(breaks, prepend=-1) - 1
        ids = np.delete(ids, breaks)
        if slow.any():
            others = np.flatnonzero(slow)
            more = [x.ids for x in self.slow.encode_batch(
                [raw[starts[i]:ends[i]].decode() for i in others], add_special_tokens=False)]
            at = np.repeat((np.cumsum(counts) - counts)[others], [len(x) for x in more])
            ids = np.insert(ids, at, np.array([i for x in more for i in x], np.int64))
            counts[others] = [len(x) for x in more]
        return ids, np.concatenate([[0], np.cumsum(counts)])


def gather(values: np.ndarray, first: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``picks`` of a list of lists, joined, and where each begins."""
    sizes = np.diff(first)[picks]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1][picks] - begins[:-1], sizes)
    return values[at], begins
