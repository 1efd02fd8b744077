"""Sharding, quality rules, near copies, surrogates, search and scoring on small tables."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from coinlens.llm import kdtree_search, ngram_join, ppm, quality_ledger, sharding, surrogates
from coinlens.llm.textblocks import blocks
from coinlens.session import scratch_path
from llm_texts import PROSE, TEXTS


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards_are_exact_and_gapless(spark, docs, no_docs):
    rows = sharding.shard_rows(docs, ["doc_id", "shard"], 5, cell_rows=2).toPandas()
    assert len(rows) == len(TEXTS) + 1
    ids = spark.range(1000).withColumn("same", F.lit(None).cast("string"))
    dealt = sharding.shard_rows(ids.select("same").union(ids.select("same")), ["same"], 7, cell_rows=100).toPandas()
    for _, own in dealt.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own))) and len(own) in (285, 286)
    assert sharding.shard_rows(no_docs, ["doc_id"]).count() == 0


def test_shards_hold_the_texts(spark, docs, no_docs):
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(None, "one"), (None, None), (None, None)], "doc_id bigint, text string"))
    path = scratch_path(spark, "test-shards")
    sharding.write_shards(more, path, 4)
    found = spark.read.parquet(path).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(tuple(r) for r in more.collect())
    slots = Counter(r["shard"] for r in found)
    assert {(r["shard"], r["slot"]) for r in found} == {(s, i) for s in range(4) for i in range(slots[s])}
    assert max(slots.values()) - min(slots.values()) <= 1
    assert sharding.write_shards(no_docs, scratch_path(spark, "test-no-shards")).count() == 0


def test_hypergeometric_draws_follow_their_law(spark):
    drawn = spark.range(20_000).select(sharding.hypergeometric(F.lit(7).cast("long"), F.lit(13).cast("long"), F.lit(9).cast("long"), F.col("id")).alias("k"))
    counts = {r["k"]: r["count"] for r in drawn.groupBy("k").count().collect()}
    for k in range(8):
        want = 20_000 * math.comb(7, k) * math.comb(13, 9 - k) / math.comb(20, 9)
        assert abs(counts.get(k, 0) - want) < 5 * math.sqrt(want) + 1


def test_quality_measurements(docs, no_docs):
    for r in quality_ledger.ledger(docs).collect():
        own, seen, repeated = words(TEXTS[r["doc_id"]]), [], 0
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        for line in (TEXTS[r["doc_id"]] or "").split("\n"):
            repeated += line in seen
            seen += [line] if words(line) else []
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), repeated, len(covered))
        assert r["shard"] == "x"
    costs = {r["rule"]: r["failed"] for r in quality_ledger.ablation(quality_ledger.ledger(docs), "base").collect()}
    assert costs == {"few_words": 7, "repeated_windows": 2}
    kept = quality_ledger.keep_good(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 2}
    assert quality_ledger.ledger(no_docs).count() == 0


def test_windows_are_told_apart_by_all_bits_of_their_hashes(spark, monkeypatch):
    monkeypatch.setattr(quality_ledger, "_window_hashes", lambda hashes, n: F.expr("transform(sequence(1, 8), i -> shiftleft(cast(i as bigint), 60))"))
    df = spark.createDataFrame([("a b c d e f g h i j",)], "text string")
    assert quality_ledger.measure(df).first()["n_repeat_words"] == 0


def test_near_copies_match_all_pairs(spark, docs, no_docs):
    rng = np.random.default_rng(3)
    base, texts = PROSE.split(), [t or "" for t in TEXTS]
    for edits in rng.integers(0, 9, 60):  # a group whose copies differ by more and more words
        own = list(base)
        for place in rng.integers(0, len(own), edits):
            own[place] = f"new{rng.integers(1000)}"
        texts.append(" ".join(own))
    for copy in range(60):  # and one in which all but a few share edits that the others lack
        own = [w + "s" if i % 16 == 0 and copy % 12 else w for i, w in enumerate(reversed(base))]
        for place in rng.integers(0, len(own), copy % 5):
            own[place] = f"new{rng.integers(1000)}"
        texts.append(" ".join(own))
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in (words(t.lower() if t.isascii() else t) for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = ngram_join.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert ngram_join.keep_one(docs).columns == docs.columns
    assert ngram_join.near_copies(no_docs).count() == 0


def test_surrogates_replace_and_stay_distinct(spark, no_docs):
    # Invented personal data and secrets.
    text = 'Mrs Anna Kohl, anna.kohl@mail.example, +1 (212) 555-0100, 10.20.30.40, 4111 1111 1111 1111, password="a1b2c3d4e5f6"'
    df = spark.createDataFrame([(1, text), (2, "call +1 (212) 555-0100"), (3, None), (4, "Version 3.0 of 2024")], "id int, text string")
    out = {r["id"]: r["text"] for r in surrogates.replace_entities(df, "key").collect()}
    for private in ("Kohl", "anna.kohl", "555-0100", "10.20.30.40", "1111 1111", "a1b2c3d4e5f6"):
        assert private not in out[1]
    assert out[1].startswith("Mrs ") and re.sub(r"\w", "", out[1]).count("@") == 1
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[1])[0] == out[2][5:]
    assert out[3] is None and out[4] == "Version 3.0 of 2024"
    assert surrogates.collisions(surrogates.entities(df, "key")).count() == 0
    assert len({surrogates.replace(f"{i:03}", b"key", "x") for i in range(1000)}) == 1000
    assert surrogates.replace_entities(no_docs, "key").count() == 0


def test_whole_names_and_their_later_mentions_are_replaced(spark):
    # Invented people.
    text = "Mrs Anna Kohl met Dr Martin Luther King and Mr. J. Smith. KOHL and Anna left; King's friend Smith, Frau Eva Maier-Lutz and Mr O'Neill stayed. Herr Ludwig van Beeth sang."
    out = surrogates.replace_entities(spark.createDataFrame([(text,)], "text string"), "key").first()["text"]
    for name in ("Anna", "Kohl", "KOHL", "Martin", "Luther", "King", "J.", "Smith", "Eva", "Maier", "Lutz", "Neill", "Ludwig", "Beeth"):
        assert name not in out
    new = re.fullmatch(r"Mrs (\w+) (\w+) met Dr \w+ \w+ (\w+) and Mr\. \w\. (\w+)\. (\w+) and (\w+) left; (\w+)'s friend (\w+), Frau \w+ \w+-\w+ and Mr O'\w+ stayed\. Herr \w+ van \w+ sang\.", out)
    anna, kohl, king, smith, *later = new.groups()
    assert later == [kohl.upper(), anna, king, smith]


def test_ordinary_words_and_numbers_stay(spark):
    # Invented people and numbers; the card number has a valid check digit, the others are no cards.
    kept = "will come in May. Brown bread on a green table, ISBN 9783161484100, order 1234567890123456, 2024-05-17."
    text = f"Dr May {kept} Mrs Ida Brown and Ida Brown paid with 4111111111111111 27."
    out = surrogates.replace_entities(spark.createDataFrame([(text,)], "text string"), "key").first()["text"]
    assert kept in out and not out.startswith("Dr May")
    new = re.search(r"Mrs (\w+ \w+) and (\w+ \w+) paid with (\d{16}) 27\.", out)
    assert new[1] == new[2] and "Brown" not in new[1] and new[3] != "4111111111111111"


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[100:160] = vectors[0]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [1.0])]
    df = spark.createDataFrame([*((i, v) for i, v in enumerate(vectors.tolist())), *odd], "vec_id bigint, embedding array<double>")
    exact = kdtree_search.quantize(df)
    found = kdtree_search.top_k(exact, exact.where("vec_id % 20 = 0"), 5, shard_rows=150).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want
    twice = exact.unionByName(exact)
    again = kdtree_search.top_k(twice, twice.where("vec_id % 20 = 0"), 5, shard_rows=150).orderBy("query_id", "rank")
    assert [tuple(r) for r in again.collect()] == want
    none = exact.where("false")
    assert kdtree_search.top_k(none, exact).count() == kdtree_search.top_k(exact, none).count() == 0


def test_scores_are_probabilities_and_baseline_is_exact(spark, docs, no_docs):
    rows = ppm.score_documents(docs, "doc_id = 2").collect()
    fold = [[*words((t or "").lower() if (t or "").isascii() else t), None] for t in TEXTS]
    train = Counter(w for i, t in enumerate(fold) if i != 2 for w in t * (2 if i == 0 else 1))
    below = sum(train.values()) + len(train) + 1
    for r in rows:
        if (TEXTS[r["doc_id"]] or "").isascii():
            assert math.isclose(r["base_score"], sum(math.log10((train[w] + 1) / below) for w in fold[r["doc_id"]]), rel_tol=1e-9)
            assert r["n_known"] == sum(train[w] > 0 for w in fold[r["doc_id"]])
    held = next(r for r in rows if r["held_out"])
    assert held["base_score"] < held["score"] < 0
    assert ppm.score_documents(no_docs, "false").count() == 0
    assert list(blocks(docs.select("text").limit(0).toArrow()["text"].combine_chunks())) == []


def test_every_context_counts_however_rare(spark):
    # Made-up texts: one line that occurs once among far more bytes than it has.
    texts = ["aaaa bbbb " * 30_000, "a quick zebra jumps", "the quick zebra jumps over it", "ein Zebra läuft"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["score"] for r in ppm.score_documents(df, "doc_id >= 2").collect()}
    follow = defaultdict(Counter)
    padded = [b"\xff" * 5 + t.encode() + b"\xff" for t in texts]
    for t in padded[:2]:
        for i in range(5, len(t)):
            for k in range(6):
                follow[t[i - k : i]][t[i]] += 1

    def chances(context):
        """Of all 256 bytes behind a context, by the definition of the method."""
        if context not in follow:
            return chances(context[1:])
        seen = follow[context]
        return [seen[b] / (seen.total() + len(seen)) if b in seen else len(seen) / (seen.total() + len(seen)) * r for b, r in enumerate(after_escape(context, set(seen)))]

    def after_escape(context, ruled_out):
        """Chances of the bytes that are not ruled out, from the next shorter context."""
        if not context:
            return [0 if b in ruled_out else 1 / (256 - len(ruled_out)) for b in range(256)]
        counts = {b: n for b, n in follow[context[1:]].items() if b not in ruled_out}
        new, deeper = len(counts), after_escape(context[1:], set(follow[context[1:]]))
        whole = sum(counts.values()) + new
        return [0 if b in ruled_out else counts[b] / whole if b in counts else (new / whole if whole else 1) * deeper[b] for b in range(256)]

    for context in list(follow):
        assert math.isclose(sum(chances(context)), 1, rel_tol=1e-9)
    for i in (1, 2, 3):
        t = padded[i]
        assert math.isclose(found[i], sum(math.log10(chances(t[j - 5 : j])[t[j]]) for j in range(5, len(t))), rel_tol=1e-9)
    grams = np.array([int.from_bytes(c + bytes([b])) for c in follow if len(c) == 5 for b in range(256)])
    n = np.array([follow[c][b] for c in follow if len(c) == 5 for b in range(256)], float)
    pairs = [(c[0] << 8 | b, m) for c in follow if len(c) == 1 for b, m in follow[c].items()]
    logs = ppm.gram_logs(grams, n, *(np.array(x) for x in zip(*pairs, strict=True)))
    assert np.allclose((10**logs).reshape(-1, 256).sum(1), 1, atol=1e-9)


def test_filter_keeps_strangers_out_of_joins(spark):
    """Few of many values share their bucket with another one."""
    values = spark.range(200_000).select(ngram_join._bucket("id").alias("bucket"))
    assert values.distinct().count() > 190_000


def test_the_filter_keeps_all_wanted_values_and_few_others(spark):
    wanted = spark.range(0, 200_000, 20).select("id")
    kept = ngram_join._likely(spark.range(200_000), "id", wanted)
    assert kept.join(wanted, "id").count() == 10_000
    assert kept.count() < 10_000 + 190_000 // 100
    # What is broadcast: a number for 64 buckets.
    assert spark.range(10_000_000).select((ngram_join._bucket("id") / 64).cast("long").alias("w")).distinct().count() <= 1 << 17
