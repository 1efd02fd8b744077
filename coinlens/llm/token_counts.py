"""Token counts of whole texts, huge ones encoded in overlapping chunks.

A text beyond ``CHUNK`` characters is encoded chunk by chunk, each reaching into the
next.  Two chunks are joined at a boundary that both find in their overlap and that
is proven stable: white space stands there, which no token and no split pattern of
the vocabulary crosses, and the same tokens stand around it in both.  If there is
none, the overlap is doubled, at last up to the end of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlens.llm.textblocks import blocks
from coinlens.llm.vocab import vocabulary
from coinlens.sources.tables import table_path

#: Characters of a chunk, and of its first overlap with the next one.
CHUNK, OVERLAP = 1 << 15, 256

#: Tokens before and after a boundary that have to agree in both chunks.
AGREE = 2


def _boundaries(encoding, text: str, at: int) -> dict[int, tuple]:
    """White space between tokens as places in the whole text: the tokens around it, and those before it."""
    ids, spans = encoding.ids, encoding.offsets
    found = {}
    for i in range(AGREE, len(ids) - AGREE + 1):
        place = spans[i - 1][1]
        if place < len(text) and text[place].isspace() and spans[i][0] >= place:
            found[at + place] = (tuple(ids[i - AGREE : i + AGREE]), i)
    return found


def count_long(text: str, encoder: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of one text, from overlapping chunks of it."""
    total, start, skipped = 0, 0, 0
    left = encoder.encode(text[:chunk + overlap], add_special_tokens=False)
    reach, width = chunk + overlap, overlap
    while reach < len(text):
        begin = max(start + 1, reach - width)
        right_reach = min(len(text), begin + chunk + overlap)
        right = encoder.encode(text[begin:right_reach], add_special_tokens=False)
        ours = _boundaries(left, text[start:reach], start)
        theirs = _boundaries(right, text[begin:right_reach], begin)
        common = [p for p in ours if p in theirs and ours[p][0] == theirs[p][0]]
        if common:
            place = common[len(common) // 2]
            total += ours[place][1] - skipped
            left, start, reach, skipped, width = right, begin, right_reach, theirs[place][1], overlap
        else:  # widen: the left chunk reaches further, and the right one starts as far back
            width *= 2
            reach = min(len(text), reach + width // 2)
            left = encoder.encode(text[start:reach], add_special_tokens=False)
    return total + len(left.ids) - skipped


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of whole texts; a null text is empty.

    Counts are those of the ``tokenizers`` library for the file ``tokenizer``, without
    added special tokens.  Other columns are ignored, and repeated rows count each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(tokenizer)
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            n_bytes = pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
            huge = np.flatnonzero(pc.utf8_length(text).to_numpy(zero_copy_only=False) > 2 * chunk)
            usual = pc.if_else(pa.array(np.isin(np.arange(len(text)), huge)), "", text) if len(huge) else text
            counts = np.concatenate([pieces.count(block) for block in blocks(usual)] or [np.zeros(0, np.int64)])
            for row in huge.tolist():
                counts[row] = count_long(text[row].as_py(), pieces.library, chunk)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(counts.astype(np.int64))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
