"""Byte-level BPE token ids for whole text columns.

The vocabulary file is the JSON of the ``tokenizers`` library; ids are the ones that library
gives. Texts are cut before single spaces between two visible characters, where this kind of
vocabulary always ends a token. Each distinct word of a slice is then encoded once.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken

from cityzones.llm import hashing

# The split pattern of this family of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the pattern knows it, in runs too long for its look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """The visible character with which the file writes each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ColumnTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        characters = _byte_characters()
        ranks = {bytes(characters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("column", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)

    def _ids(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            # The pattern takes the run as one piece, but leaves its last character to a word that follows.
            end = run.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            ids += self.encoding.encode(text[done:run.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[run.start():end])
            done = end
        return ids + self.encoding.encode(text[done:], allowed_special="all")

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows joined, and the rows' bounds among them. ``data`` holds the rows' UTF-8."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        # Two-byte letters that start with C3 are never white space; other non-ASCII text is not cut.
        letter = data == 0xC3
        visible = (data > 32) & (data < 127)
        ends = visible.copy()
        ends[1:] |= letter[:-1]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & ends[:-2] & (visible | letter)[2:]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
                                      ).dictionary_encode()
        distinct, which = words.dictionary, words.indices.to_numpy()
        _, at, content = distinct.buffers()
        at = np.frombuffer(at, np.int64)[:len(distinct) + 1]
        content = np.frombuffer(content, np.uint8)[:at[-1]]
        # Words that begin with a space and end visibly can stand side by side in one text.
        last = at[1:] - 1
        joinable = (content[at[:-1]] == 32) & ((content[last] > 32) & (content[last] < 127)
                                               | (content[last - 1] == 0xC3) & (last > at[:-1]))
        lengths = np.diff(at)
        text = content[np.repeat(joinable, lengths)].tobytes().decode()
        joined = np.array(self._ids(text), np.uint32)
        token_ends = np.cumsum(self.sizes[joined])
        upto = np.searchsorted(token_ends, np.cumsum(lengths[joinable]), "right")
        starts, counts = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        counts[joinable] = np.diff(upto, prepend=0)
        starts[joinable] = upto - counts[joinable]
        others, total = [joined], len(joined)
        for i in np.flatnonzero(~joinable).tolist():
            ids = self._ids(content[at[i]:at[i + 1]].tobytes().decode())
            others.append(np.array(ids, np.uint32))
            starts[i], counts[i] = total, len(ids)
            total += len(ids)
        of_words = counts[which]
        ids = np.concatenate(others)[hashing.ranges(starts[which], of_words)]
        return ids, np.concatenate([[0], np.cumsum(of_words)])[np.searchsorted(cuts, bounds)]
