"""Token ids of many texts from a ``tokenizers`` file, encoding each distinct word once.

A text is cut where its tokens cannot straddle: before a space that a word
follows (byte-level vocabularies, whose tokens keep the space) or at white space
(vocabularies with word ends, which drop it).  The ids of a piece are kept in a
fixed-size table by the piece's 64-bit hash, so running text costs a table lookup
per word.  New pieces are encoded together by ``tiktoken`` from the ranks in the
same file; those it might treat otherwise (long, holding special strings or
letters beyond Latin) go to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from coinlens.llm.textblocks import Block, range_hashes, words

#: Pieces up to this many bytes are kept and may be encoded together.
SHORT = 96

#: Ends a word (vocabularies with word ends) or separates pieces; pieces holding them go the other way.
MARK, BREAK = "\x00", "\n"
BREAK_ID = 1 << 24

#: Split patterns of the two kinds of vocabulary, as their files have them, but for the marks.
SPACE_PATTERN = r"\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?![^\s\x00])|\s+"
WORD_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

#: Bytes after which a space surely starts a new piece: no white space, and no lead byte of any.
AFTER_SPACE = np.ones(256, bool)
AFTER_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False

#: What sends a piece to ``tokenizers``: control characters, special strings, anything beyond Latin.
UNUSUAL = re.compile(r"[\x00-\x1f\x7f-\xa0ɐ-\U0010ffff]|<\|")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, with the byte.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Encodes blocks of texts with one tokenizer file, keeping the pieces it has met."""

    def __init__(self, path: str, slot_bits: int = 22, pool_size: int = 1 << 24):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        ranks = {}
        for token, i in model["vocab"].items():
            ends = bool(self.suffix) and token.endswith(self.suffix)
            stem = token[: len(token) - len(self.suffix) * ends]
            if all(c in letters for c in stem):
                ranks[bytes(letters[c] for c in stem) + MARK.encode() * ends] = i
        if self.suffix:
            ranks[BREAK.encode()] = BREAK_ID
            ranks[MARK.encode()] = BREAK_ID + 1
            pattern = r"[^\x00\n]+\x00|\n"
        else:
            ranks[MARK.encode()] = BREAK_ID
            pattern = SPACE_PATTERN
        self.together = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.shift = np.uint64(64 - slot_bits)
        self.keys = np.zeros(1 << slot_bits, np.uint64)
        self.at = np.zeros(1 << slot_bits, np.int32)
        self.size = np.zeros(1 << slot_bits, np.int32)
        self.pool = np.zeros(pool_size, np.uint32)
        self.used = 0

    def pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the pieces, and for each text the number of pieces before it."""
        if self.suffix:
            return words(block)
        cut = np.zeros(len(block.data) + 1, bool)
        spaces = np.flatnonzero(block.data[:-1] == 0x20)
        cut[spaces[AFTER_SPACE[block.data[spaces + 1]]]] = True
        cut[block.offsets] = True
        cuts = np.flatnonzero(cut)
        return cuts[:-1], cuts[1:], np.searchsorted(cuts, block.offsets)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece, as the library gives them."""
        texts = [p.decode("utf-8") for p in pieces]
        out: list = [None] * len(texts)
        usual = [i for i, t in enumerate(texts) if len(pieces[i]) <= SHORT and not UNUSUAL.search(t)]
        if usual:
            if self.suffix:
                joined = BREAK.join(texts[i] for i in usual)
                if not joined.isascii():
                    joined = unicodedata.normalize("NFC", joined)
                joined = WORD_PIECE.sub(lambda m: m[0] + MARK, joined.lower()) + BREAK
            else:
                joined = MARK.join(texts[i] for i in usual) + MARK
            ids = self.together.encode_to_numpy(joined, disallowed_special=())
            ends = np.flatnonzero(ids == BREAK_ID)
            first = 0
            for i, end in zip(usual, ends.tolist(), strict=True):
                out[i] = ids[first:end]
                first = end + 1
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, encoded in zip(rest, self.library.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = np.array(encoded.ids, np.uint32)
        return out

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts (uint32), and where each text's ids start, with the end."""
        at, size, before, pool = self._lookup(block)
        total = np.concatenate(([0], np.cumsum(size)))
        return pool[np.repeat(at - total[:-1], size) + np.arange(total[-1])], total[before]

    def count(self, block: Block) -> np.ndarray:
        """The number of ids of each text of a block."""
        _, size, before, _ = self._lookup(block)
        return np.diff(np.concatenate(([0], np.cumsum(size)))[before])

    def _second(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def _lookup(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Place and number of each piece's ids in a pool, the pieces before each text, and the pool."""
        starts, ends, before = self.pieces(block)
        keys = range_hashes(block.data, starts, ends)
        slots = (keys >> self.shift).astype(np.int64)
        other = np.flatnonzero(self.keys[slots] != keys)  # a piece stands in either of two slots
        slots[other] = self._second(keys[other])
        at, size = self.at[slots].astype(np.int64), self.size[slots].astype(np.int64)
        new = np.flatnonzero((self.keys[slots] != keys) | (ends - starts > SHORT))
        if not len(new):
            return at, size, before, self.pool
        _, one, same = np.unique(keys[new], return_index=True, return_inverse=True)
        raw, picked = block.data.tobytes(), new[one]
        ids = self.encode_pieces([raw[a:b] for a, b in zip(starts[picked].tolist(), ends[picked].tolist(), strict=True)])
        sizes = np.array([len(x) for x in ids], np.int64)
        total = int(sizes.sum())
        pool, base = self.pool, self.used
        if base + total > len(self.pool):  # start anew; what this block has already found stays in the old pool
            pool, base = np.concatenate([self.pool[: self.used], *ids]), self.used
            self.keys[:] = 0
            self.pool, self.used = np.zeros_like(self.pool), 0
        else:
            self.pool[base : base + total] = np.concatenate(ids)
            self.used += total
            own = (keys[picked] >> self.shift).astype(np.int64)
            own = np.where(self.keys[own] == 0, own, self._second(keys[picked]))
            self.keys[own], self.at[own], self.size[own] = keys[picked], base + np.cumsum(sizes) - sizes, sizes
        at[new], size[new] = (base + np.cumsum(sizes) - sizes)[same], sizes[same]
        return at, size, before, pool


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each Python process."""
    return Vocabulary(path)
