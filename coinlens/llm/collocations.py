"""Phrases whose words belong together, mined with tries that are sent to the texts.

A phrase can be frequent only if every phrase within it is (the Apriori rule).  So
candidates grow word by word: a window of the texts is looked at only if the two windows
within it that are one word shorter have passed.  Windows are first counted by their hashes;
what reaches the least count becomes a candidate.

The candidates' exact counts come from double-array tries.  All places of a text walk the
trie at once, one word per step: the next state of each is an array look-up, places that
leave the trie drop out, and those at the end of a candidate are counted.  Tries hold a
bounded number of phrases, so what is broadcast doesn't grow with the corpus; more
candidates make more tries.

Words are told apart by 64-bit hashes of their language and bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.textblocks import mix, range_hashes
from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: Bytes that end a piece of text, and those that separate the words of a piece.
BREAKS, GAPS = np.zeros(256, bool), np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS[[0x20, 0x09]] = True

#: Lower case of A-Z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bits of a filter of windows, and phrases in a trie, at most: both bound what is broadcast.
FILTER_BITS, TRIE_PHRASES = 1 << 26, 1 << 19

#: Phrases whose counts travel together.
SLICE = 1 << 13

#: One document in so many gives its key with the windows it holds.
NAMED = 16

#: Bytes of text that are worked on at a time; only a longer piece without a break exceeds them.
CHUNK = 1 << 20


class Words(NamedTuple):
    """The words of a chunk: bytes, starts, ends, a hash each, the piece that each stands in, and its document's key."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    pieces: np.ndarray
    keys: np.ndarray


def language_code(lang: str) -> np.uint64:
    """A hash that keeps the words of different languages apart.

    It is mixed once more than a word's, as a word may be spelt like a language.
    """
    raw = np.frombuffer(lang.encode(), np.uint8)
    return mix(range_hashes(raw, np.array([0]), np.array([len(raw)])))[0]


def _chunks(texts: pa.Array, keys: np.ndarray, chunk: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of all texts, each with a break behind it, cut at breaks; and for each byte its document's key."""
    waiting, size, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        while len(raw) > chunk:  # a very long text
            ends = np.flatnonzero(BREAKS[raw[chunk:]])
            end = chunk + ends[0] + 1 if len(ends) else len(raw)
            yield raw[:end], np.full(end, keys[i])
            raw = raw[end:]
        waiting.append(np.append(raw, np.uint8(0x0A)))
        size += len(raw)
        if size > chunk or i + 1 == len(texts):
            yield np.concatenate(waiting), np.repeat(keys[first : i + 1], [len(w) for w in waiting])
            waiting, size, first = [], 0, i + 1


def words(data: np.ndarray, lang: np.uint64, keys: np.ndarray | None = None) -> Words:
    """All words of a chunk of one language."""
    solid = ~(BREAKS | GAPS)[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False]))))
    starts, ends = edges[::2], edges[1::2]
    codes = mix(range_hashes(data, starts, ends, fold_case=True) ^ lang)
    return Words(data, starts, ends, codes, np.cumsum(BREAKS[data])[starts], starts if keys is None else keys[starts])


def windows(own: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word the hash of the window of ``length`` words that begins there, and whether its piece holds it."""
    count = max(0, len(own.codes) - length + 1)
    codes = own.codes[:count]
    for i in range(1, length):
        codes = mix(codes * np.uint64(3) + own.codes[i : i + count])
    return codes, own.pieces[:count] == own.pieces[length - 1 : length - 1 + count]


def _passes(flags: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes % np.uint64(len(flags) * 8)
    return flags[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _over_texts(docs: DataFrame, work: Callable[[Words, str], pa.RecordBatch | None], schema: str, last: Callable[[], pa.RecordBatch] | None = None) -> DataFrame:
    """Run ``work`` over the words of all texts, chunk by chunk; ``last`` follows at the end of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                code = language_code(lang)
                own = batch.filter(pc.equal(batch["lang"], lang))
                for data, keys in _chunks(own["text"], own["key"].to_numpy(), CHUNK):
                    found = work(words(data, code, keys), lang)
                    if found is not None:
                        yield found
        if last is not None:
            yield last()

    return docs.mapInArrow(run, schema)


def _count_windows(docs: DataFrame, length: int, flags) -> DataFrame:
    """``code, n``: how often each window of ``length`` words occurs whose shorter windows passed.

    ``key`` is that of a document that holds it; if it is -1, a document with key -1 does.
    """

    def work(own: Words, lang: str) -> pa.RecordBatch:
        codes, whole = windows(own, length)
        if length > 1:
            passed = _passes(flags.value, windows(own, length - 1)[0])
            whole = whole & passed[:-1] & passed[1:] if len(codes) else whole
        found, first, n = np.unique(codes[whole], return_index=True, return_counts=True)
        keys = own.keys[: len(codes)][whole][first]
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(keys), pa.array(n)], ["code", "key", "n"])

    return _over_texts(docs, work, "code bigint, key int, n bigint").groupBy("code").agg(F.max("key").alias("key"), F.sum("n").alias("n"))


def document_keys(docs: DataFrame) -> Column:
    """A hash of each document, or -1 for all but one in ``NAMED``.

    Nearly all windows that are counted are rare, and their keys would only add to what is
    shuffled; one repeated value packs well, zeros less so.  A frequent window is nearly always
    met in a document with a key of its own.
    """
    key = F.hash("text", *[c for c in docs.columns if c == "doc_id"]).bitwiseAND(0x7FFFFFFF)
    return F.when(key % NAMED == 0, key).otherwise(-1)


def at_document(codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A hash of each window together with its document."""
    return codes ^ keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _filter(codes: DataFrame, bits: int) -> np.ndarray:
    """A bit for each hash, as bytes.  Other hashes may share one: they pass as well, none is lost."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            if "key" in batch.schema.names:
                codes = at_document(codes, batch["key"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array((codes % np.uint64(bits)).astype(np.int64))], ["place"])

    cells = codes.mapInArrow(places, "place bigint").groupBy(F.expr("place div 8").alias("cell")).agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("bits"))
    found, flags = cells.toArrow(), np.zeros(bits // 8, np.uint8)
    flags[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return flags


def candidates(docs: DataFrame, least: int, longest: int, root: str, bits: int = FILTER_BITS) -> DataFrame:
    """Windows of up to ``longest`` words that may occur ``least`` times: ``lang, phrase, length``.

    None that does is missing.  ``docs`` has ``text``, ``lang`` and ``key``, from
    :func:`document_keys`; the last two are not null.
    """
    spark = docs.sparkSession
    filters, shorter = [], None
    for length in range(1, longest + 1):
        _count_windows(docs, length, shorter).where(F.col("n") >= least).select("code", "key").write.parquet(f"{root}/codes/length={length}")
        shorter = spark.sparkContext.broadcast(_filter(spark.read.parquet(f"{root}/codes/length={length}").select("code"), bits))
        filters.append(shorter)
    passed = spark.read.schema("code bigint, key int, length int").parquet(f"{root}/codes")
    # A candidate's words are read in one document that holds it, not wherever it occurs; only
    # if that has no key of its own, in all such documents.
    sources = spark.sparkContext.broadcast(_filter(passed.select("code", "key"), bits))

    def work(own: Words, lang: str) -> pa.RecordBatch:
        found = []
        for length, flags in enumerate(filters, 1):
            codes, whole = windows(own, length)
            places = np.flatnonzero(whole & _passes(flags.value, codes))
            places = places[_passes(sources.value, at_document(codes[places], own.keys[places]))]
            codes, first = np.unique(codes[places], return_index=True)
            for code, i in zip(codes.view(np.int64).tolist(), places[first].tolist(), strict=True):
                parts = [LOWER[own.data[a:b]].tobytes() for a, b in zip(own.starts[i : i + length], own.ends[i : i + length], strict=True)]
                found.append((code, length, b" ".join(parts)))
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.binary())], ["lang", "code", "length", "phrase"])

    texts = _over_texts(docs, work, "lang string, code bigint, length int, phrase binary").distinct()
    texts.join(passed, ["code", "length"], "left_semi").select("lang", F.col("phrase").cast("string").alias("phrase"), "length").write.parquet(f"{root}/candidates")
    for flags in (*filters, sources):
        flags.destroy()
    return spark.read.parquet(f"{root}/candidates")


class Trie(NamedTuple):
    """A double array: from state s, word w leads to ``base[s] + w`` if ``owner`` names s there.

    ``alphabet`` holds the sorted hashes of all words, ``accepts`` the phrase that ends at a state, or -1.
    """

    alphabet: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    accepts: np.ndarray


def build_trie(phrases: list[np.ndarray]) -> Trie:
    """The trie of phrases, each given by its words' hashes."""
    sizes = np.array([len(p) for p in phrases])
    alphabet, symbols = np.unique(np.concatenate(phrases), return_inverse=True)
    grid = np.full((len(phrases), sizes.max()), -1)
    grid[np.arange(grid.shape[1]) < sizes[:, None]] = symbols
    # Nodes level by level: the distinct pairs of a parent and a word.
    node, parents, arcs = np.zeros(len(phrases), np.int64), [np.array([-1])], [np.array([-1])]
    total = 1
    for level in range(grid.shape[1]):
        live = np.flatnonzero(sizes > level)
        pairs, inverse = np.unique(node[live] * len(alphabet) + grid[live, level], return_inverse=True)
        node[live] = total + inverse
        parents.append(pairs // len(alphabet))
        arcs.append(pairs % len(alphabet))
        total += len(pairs)
    parents, arcs = np.concatenate(parents), np.concatenate(arcs)
    # Children of a node stand together; nodes with many find their places first.
    order = np.argsort(parents, kind="stable")[1:]
    inner, first, counts = np.unique(parents[order], return_index=True, return_counts=True)
    owner, base, state = np.full(2 * (total + len(alphabet)), -1), np.zeros(total, np.int64), np.zeros(total, np.int64)
    owner[0], free, rng = -2, 1, np.random.default_rng(7)
    for i in np.argsort(-counts, kind="stable"):
        children = order[first[i] : first[i] + counts[i]]
        own = arcs[children]
        while owner[free] != -1:
            free += 1
        # The first free cell, then random ones, then behind all others.
        tries = np.concatenate(([free], rng.integers(free, len(owner), 30))) - own[0]
        cells = tries[:, None] + own
        fits = (cells < len(owner)).all(1)
        fits[fits] = (owner[cells[fits]] == -1).all(1)
        if fits.any():
            place = tries[fits.argmax()]
        else:
            place = len(owner) - own[0]
            owner = np.concatenate((owner, np.full(max(len(alphabet), len(owner) // 4), -1)))
        base[inner[i]], state[children] = place, place + own
        owner[place + own] = inner[i]
    # Nodes are known by their cells from here on.
    size = len(owner)
    bases, accepts = np.zeros(size, np.int64), np.full(size, -1)
    bases[state], accepts[state[node]] = base, np.arange(len(phrases))
    owners = np.where(owner >= 0, state[np.maximum(owner, 0)], -1)
    return Trie(alphabet, *(a.astype(np.int32) for a in (bases, owners, accepts)))


def walk(trie: Trie, own: Words, longest: int, counts: np.ndarray) -> None:
    """Add to ``counts`` how often each phrase of the trie occurs."""
    symbols = np.searchsorted(trie.alphabet, own.codes)
    symbols[symbols == len(trie.alphabet)] = 0
    symbols = np.where(trie.alphabet[symbols] == own.codes, symbols, -1)
    places, states = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
    for step in range(longest):
        inside = places + step < len(symbols)
        places, states = places[inside], states[inside]
        word = symbols[places + step]
        cells = trie.base[states] + word
        alive = (word >= 0) & (own.pieces[places] == own.pieces[places + step]) & (cells >= 0) & (cells < len(trie.owner))
        alive[alive] = trie.owner[cells[alive]] == states[alive]
        places, states = places[alive], cells[alive]
        ends = trie.accepts[states]
        counts += np.bincount(ends[ends >= 0], minlength=len(counts))


def phrase_codes(lang: str, phrase: str) -> np.ndarray:
    """The hashes of a phrase's words."""
    return words(np.frombuffer(phrase.encode(), np.uint8), language_code(lang)).codes


def count_phrases(docs: DataFrame, phrases: DataFrame, longest: int, root: str, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, phrase, length, n``: how often each phrase occurs within pieces of its language's texts."""
    spark = docs.sparkSession
    tries = -(-phrases.count() // trie_phrases)
    dealt = phrases.withColumn("trie", F.pmod(F.xxhash64("lang", "phrase"), F.lit(max(1, tries))))
    for number in range(tries):
        own = dealt.where(F.col("trie") == number).toArrow()
        trie = spark.sparkContext.broadcast(build_trie([phrase_codes(*p) for p in zip(own["lang"].to_pylist(), own["phrase"].to_pylist(), strict=True)]))
        _count_by_trie(docs, trie, len(own), longest).write.parquet(f"{root}/counts/{number}")
        named = own.select(["lang", "phrase", "length"]).append_column("id", pa.array(np.arange(len(own))))
        counts = spark.read.parquet(f"{root}/counts/{number}")
        spark.createDataFrame(named).join(counts, "id").drop("id").write.parquet(f"{root}/phrases/trie={number}")
        trie.destroy()
    if not tries:
        return phrases.withColumn("n", F.lit(0).cast("long"))
    return spark.read.parquet(f"{root}/phrases").drop("trie")


def _count_by_trie(docs: DataFrame, trie, size: int, longest: int) -> DataFrame:
    """``id, n`` of all phrases of one trie: each task counts on its own, then the counts are added up."""
    counts: list[np.ndarray] = []

    def work(own: Words, lang: str) -> None:
        if not counts:
            counts.append(np.zeros(-(-size // SLICE) * SLICE, np.int64))
        walk(trie.value, own, longest, counts[0])

    def last() -> pa.RecordBatch:
        slices = counts.pop().reshape(-1, SLICE) if counts else np.zeros((0, SLICE), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array([own.tobytes() for own in slices], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, raw in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                own = np.frombuffer(raw.as_buffer(), np.int64)
                sums[number] = sums[number] + own if number in sums else own
        for number, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICE) + number * SLICE), pa.array(total)], ["id", "n"])

    slices = _over_texts(docs, work, "slice bigint, counts binary", last)
    return slices.repartition("slice").mapInArrow(add, "id bigint, n bigint")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur at least ``least`` times.

    ``docs`` has ``text`` (null: empty), ``lang`` (null: ``und``) and maybe ``doc_id``.  A-Z count as a-z; phrases
    don't cross ``.,;:!?`` or line ends.  A phrase of ``a`` occurrences is cut in two where
    1000 * a * n / (l * r) is least, rounded down, with ``l`` and ``r`` the occurrences of its
    parts and ``n`` all words of the language; that is its score.  Phrases that occur
    no more often than a longer one around them are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    root = scratch_path(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", document_keys(docs).alias("key"))
    found = count_phrases(texts, candidates(texts, least, longest, root), longest, root, trie_phrases).where(F.col("n") >= least)
    totals = _over_texts(texts, lambda own, lang: pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([len(own.codes)])], ["lang", "n"]), "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
    parts = found.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = parts.withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    left, right = (found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    wide = {c: f"cast({c} as decimal(19,0))" for c in "alnr"}
    score = F.expr(f"(1000 * {wide['a']} * cast(n as decimal(15,0))) div ({wide['l']} * {wide['r']})")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The most frequent longer phrase around each phrase.
    inner = parts.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)"))).withColumn("start", F.explode(F.expr("sequence(1, length - size + 1)")))
    around = inner.groupBy("lang", joined(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = best.join(around, ["lang", "phrase"], "left").where(F.coalesce("around", F.lit(0)) < F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language among those that occur 100 times."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
