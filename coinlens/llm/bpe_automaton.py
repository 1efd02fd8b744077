"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its labels.

A state is the last token, an arc the next one, and the label of an arc the bytes of
its token.  At first every byte may follow every byte.  Each merge ``a b -> c`` then
adds a gadget: ``c`` may be entered wherever ``a`` may and left the way ``b`` may be,
and the arc from ``a`` to ``b`` goes.  The paths that are left after all merges are
exactly the token sequences that byte-pair encoding makes, one for each text.

The gadgets are kept as tables: when a token was made, from which halves, and when an
arc was cut.  Whether an arc exists follows from them by going back to the moment its
later end was made.  An arc is worked out when a word first asks for it, then stored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.textblocks import blocks
from coinlens.llm.vocab import Vocabulary, byte_letters
from coinlens.sources.tables import table_path

#: Words as byte-level vocabularies split them; white space by its Unicode property.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Arcs are forgotten beyond this many; they can be worked out again.
MOST_ARCS = 1 << 22


class MergeAutomaton:
    """The automaton of an ordered list of merges.

    ``labels`` maps each token id to its bytes; ``merges`` lists pairs of ids with the id they make.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.made: dict[int, tuple[int, int, int]] = {}  # token -> merge number, left and right half
        self.cut: dict[tuple[int, int], int] = {}  # arc -> number of the merge that removed it
        self.arcs: dict[tuple[int, int], bool] = {}
        for number, (left, right, token) in enumerate(merges):
            if token not in self.made and self._exists(left, right, number):
                self.made[token] = number, left, right
                self.cut[left, right] = number
        self.next: list[dict[int, int]] = [{}]  # a trie of the labels; tokens by node
        self.token: list[int] = [-1]
        for token, label in labels.items():
            if len(label) == 1 or token in self.made:
                node = 0
                for byte in label:
                    if byte not in self.next[node]:
                        self.next[node][byte] = len(self.next)
                        self.next.append({})
                        self.token.append(-1)
                    node = self.next[node][byte]
                self.token[node] = token

    def _exists(self, a: int, b: int, merges: int) -> bool:
        """Whether the arc from ``a`` to ``b`` exists once the first ``merges`` gadgets are in."""
        while True:
            if self.cut.get((a, b), merges) < merges:
                return False
            a_made, b_made = self.made.get(a), self.made.get(b)
            if a_made is None and b_made is None:
                return True
            if b_made is None or a_made is not None and a_made[0] >= b_made[0]:  # left like its right half, before the cut
                merges = a_made[0]
                a, b = a_made[2], (a_made[1] if a == b else b)
            else:  # entered like its left half, after the cut
                merges = b_made[0] + 1
                b = b_made[1]

    def follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow token ``a`` within a word."""
        arc = self.arcs.get((a, b))
        if arc is None:
            if len(self.arcs) >= MOST_ARCS:
                self.arcs.clear()
            arc = self.arcs[a, b] = self._exists(a, b, 1 << 62)
        return arc

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word: the only path whose labels spell it."""
        size = len(word)
        last, came = [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            node, before = 0, last[start]
            for end in range(start, size):
                node = self.next[node].get(word[end], -1)
                if node < 0:
                    break
                token = self.token[node]
                if token >= 0 and (before < 0 or self.follows(before, token)):
                    last[end + 1], came[end + 1] = token, start
        ids = []
        while size:
            ids.append(last[size])
            size = came[size]
        return ids[::-1]


class AutomatonVocabulary(Vocabulary):
    """A byte-level tokenizer file whose words the automaton encodes."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        labels = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        labels = labels | {i: text.encode() for text, i in self.special.items()}
        sizes = np.zeros(max(labels) + 1, np.int64)
        sizes[list(labels)] = [len(x) for x in labels.values()]
        self.label_size, self.label_at = sizes, np.cumsum(sizes) - sizes
        self.label_bytes = np.frombuffer(b"".join(labels[i] for i in sorted(labels)), np.uint8)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece: special strings first, then the automaton's path for each word."""
        out = []
        for piece in pieces:
            text, ids = piece.decode("utf-8"), []
            for part in self.specials.split(text) if self.specials and "<" in text else (text,):
                if part in self.special:
                    ids.append(self.special[part])
                else:
                    for word in WORD.findall(part):
                        ids += self.automaton.encode(word.encode("utf-8"))
            out.append(np.array(ids, np.uint32))
        return out

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The labels of ids, end to end, as bytes."""
        size = self.label_size[ids]
        ends = np.cumsum(size)
        return self.label_bytes[np.repeat(self.label_at[ids] - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)]


@lru_cache(maxsize=1)
def automaton_vocabulary(path: str) -> AutomatonVocabulary:
    """The automaton of a file, compiled once in each Python process."""
    return AutomatonVocabulary(path)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts and decode their ids again.

    Returns ``doc_id, n_tokens, ids`` (binary, little-endian uint32) and ``decoded``; a
    null text is empty, and repeated rows are encoded each.
    """
    return _map_ids(docs, tokenizer, "ids binary, decoded binary", lambda ids, text: (bytes(ids), bytes(text)))


def _map_ids(docs: DataFrame, tokenizer: str, schema: str, digest) -> DataFrame:
    kind = pa.binary() if "binary" in schema else pa.string()
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = automaton_vocabulary(tokenizer)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, starts = vocabulary.encode(block)
                text_ends = np.concatenate(([0], np.cumsum(vocabulary.label_size[ids])))[starts]
                raw, text = memoryview(ids.astype("<u4").tobytes()), memoryview(vocabulary.decode(ids).tobytes())
                cuts, ends = (4 * starts).tolist(), text_ends.tolist()
                rows = [digest(raw[a:b], text[c:d]) for a, b, c, d in zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:], strict=True)]
                columns = [pa.array(column, kind) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.first : block.last], pa.array(np.diff(starts)), *columns], ["doc_id", "n_tokens", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id bigint, n_tokens bigint, {schema}")


def run_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all documents; SHA-256 digests of the ids and of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return _map_ids(docs, tokenizer, "ids_sha256 string, decoded_sha256 string", lambda ids, text: (sha256(ids).hexdigest(), sha256(text).hexdigest()))
