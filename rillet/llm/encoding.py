"""Byte-level BPE ids of whole texts, each distinct word encoded once.

The vocabulary comes from a ``tokenizers`` JSON file.  Byte-level BPE never
merges across a space between two visible characters, so a text's ids are
those of its space-separated pieces in a row.  Distinct pieces of a batch
are found by Arrow and encoded in one call; frequent ones are remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from rillet.llm.words import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000
BATCH_BYTES = 8 << 20


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the other bytes for U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Ids of texts as little-endian 32-bit bytes, equal to the tokenizer file's own."""

    def __init__(self, vocabulary: dict[str, int], added: dict[str, int]):
        known = _byte_of_character()
        ranks = {bytes(known[c] for c in piece): i for piece, i in vocabulary.items() if piece not in added}
        self.added = added
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added
        )
        self.width = np.zeros(max([*ranks.values(), *added.values()]) + 1, dtype=np.int64)
        for piece, i in ranks.items():
            self.width[i] = len(piece)
        self.seen: dict[str, bytes] = {}

    @staticmethod
    def read(content: str) -> TextEncoder:
        """From the content of a ``tokenizers`` JSON file of byte-level BPE."""
        spec = json.loads(content)
        return TextEncoder(spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]})

    def whole(self, text: str) -> bytes:
        """Ids of one text; the text of an added token has that token's id."""
        ids = self.encoding.encode(text, allowed_special="all", disallowed_special=())
        return np.array(ids, dtype="<u4").tobytes()

    def _ids(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces, each with a space before it, from one call."""
        if not pieces:
            return {}
        joined = " " + " ".join(pieces)
        ids = np.array(self.encoding.encode_ordinary(joined), dtype="<u4")
        ends = np.cumsum(self.width[ids])
        lengths = np.fromiter((len(p.encode()) + 1 for p in pieces), np.int64, len(pieces))
        cuts = np.searchsorted(ends, np.cumsum(lengths), side="right")
        data, bounds = ids.tobytes(), [0, *(4 * cuts).tolist()]
        return {piece: data[a:b] for piece, a, b in zip(pieces, bounds, bounds[1:])}

    def column(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a column in order; a null text has none."""
        texts = texts.fill_null("").cast(pa.large_string())
        for first, last in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), BATCH_BYTES):
            part = texts.slice(first, last - first)
            lists = pc.split_pattern(part, " ")
            pieces = lists.flatten().dictionary_encode()
            distinct, codes = pieces.dictionary, pieces.indices.to_numpy()
            words = distinct.to_numpy(zero_copy_only=False).tolist()
            # Pieces that touch other white space may belong together with their neighbours.
            joined = pc.or_(pc.equal(distinct, ""), pc.not_equal(distinct, pc.utf8_trim_whitespace(distinct)))
            for added in self.added:
                joined = pc.or_(joined, pc.match_substring(distinct, added))
            joined = joined.to_numpy(zero_copy_only=False)
            new = self._ids([w for w, no in zip(words, joined.tolist()) if not no and w not in self.seen])
            table = [self.seen.get(w) or new.get(w) for w in words]
            # Words that come once in a batch are rarely seen again.
            often = np.flatnonzero(np.bincount(codes, minlength=len(words)) > 1).tolist()
            self.seen.update((words[c], table[c]) for c in often if table[c])
            if len(self.seen) > REMEMBERED:
                self.seen = {}
            bounds = np.cumsum(np.append(0, pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
            whole = np.diff(np.append(0, np.cumsum(joined[codes]))[bounds]) > 0
            codes, bounds = codes.tolist(), bounds.tolist()
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if whole[row]:
                    yield self.whole(part[row].as_py())
                else:
                    yield self.whole(words[codes[a]]) + b"".join(map(table.__getitem__, codes[a + 1 : b]))
