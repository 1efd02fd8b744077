"""Hard negatives, source mixing and collocations against brute force on small tables."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinlens.llm import collocations, hard_negatives, mixing
from llm_texts import TEXTS


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mined(ids, labels, vectors, anchors, positives=5, negatives=3):
    """All hard negatives by comparing each anchor with every vector."""
    out = set()
    for i in anchors:
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out |= {(int(ids[i]), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j])) for rank, j in enumerate(fits[:negatives], 1)}
    return out


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-40, 60, (900, 6))
    vectors[200:420] = vectors[0]  # a crowd of equal vectors, larger than a tile
    labels = rng.integers(0, 4, 900)
    labels[:450] = 1
    ids = rng.permutation(5000)[:900]
    odd = [(9001, None, [1] * 6), (9002, 1, None), (9003, 1, []), (None, 1, [1] * 6), (9004, 1, [5, 5])]
    rows = [(int(i), int(label), v.tolist()) for i, label, v in zip(ids, labels, vectors, strict=True)] + odd
    df = spark.createDataFrame(rows, "vec_id bigint, label int, vector array<bigint>").withColumn("tile", F.lit("x"))
    found = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 9 == 0, tile_rows=100).collect()]
    want = mined(ids, labels, vectors, np.flatnonzero(ids % 9 == 0))
    assert len(found) == len(want) and set(found) == want
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_hard_negatives_of_embeddings(spark, tmp_path):
    rng = np.random.default_rng(2)
    embeddings, labels = rng.normal(size=(300, 4)).astype(np.float32), np.arange(300) % 10
    rows = [(i, int(labels[i]), embeddings[i].tolist()) for i in range(300)] + [(350, 1, [float("nan")] * 4), (400, 1, [1.0, None, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = np.where(np.arange(300) % 7 == 0, (labels + 1) % 10, labels)
    whole = np.floor(embeddings.astype(np.float64) * 256).astype(np.int64)
    found = hard_negatives.run_hard_negatives(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == mined(np.arange(300), moved, whole, range(0, 300, 50))


def test_targets_fill_up_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 30, "d": 500, None: 7, "B": 0}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r["source"]: (r["number"], r["target"]) for r in mixing.source_targets(df).collect()}
    order = ["B", "a", "b", "c", "d", None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, still = 1.5 * sum(sizes.values()), dict.fromkeys(order, 0.0), set(order)
    while left > 1e-9:  # share out, cut off, share out the rest again
        by = left / sum(weight[s] for s in still)
        target = {s: t + by * weight[s] * (s in still) for s, t in target.items()}
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in order)
        target = {s: min(t, 2.0 * sizes[s]) for s, t in target.items()}
        still = {s for s in still if target[s] < 2 * sizes[s]}
    for i, source in enumerate(order):
        assert found[source] == (i, pytest.approx(target[source]))


def test_mix_follows_the_targets_everywhere(spark, docs, no_docs):
    own = [(i, " ".join(f"w{i}.{j}" for j in range(i % 40)), "abc"[i % 7 % 3] if i % 11 else None) for i in range(600)]
    df = spark.createDataFrame([*own, own[5], (None, "x y", "a"), (7, None, "b")], "doc_id bigint, text string, source string").withColumn("slot", F.lit(0))
    placed = mixing.place_documents(df)
    spans = mixing.mix(placed, block_words=16).orderBy("slot", "at").toPandas()
    targets = {r["number"]: r["target"] for r in placed.select("number", "target").distinct().collect()}
    taken = spans.groupby("number")["words"].sum()
    assert all(taken[n] == round(t) for n, t in targets.items())
    for number, target in targets.items():  # after any part of the mix, the source is close to its share
        share = (spans["words"] * (spans["number"] == number)).cumsum() - spans["words"].cumsum() * target / sum(targets.values())
        assert share.abs().max() < 16 * 8
    texts = mixing.mixed_texts(df, mixing.mix(placed, block_words=16)).orderBy("slot", "at").collect()
    assert [len(words(r["text"])) for r in texts] == spans["words"].tolist()
    assert max(Counter(w for r in texts for w in words(r["text"]) if w.startswith("w39.")).values()) <= 2
    assert mixing.mix(mixing.place_documents(no_docs.withColumn("source", F.lit("a")))).count() == 0
    assert mixing.mix(mixing.place_documents(docs.withColumn("source", F.lit(None).cast("string")))).count() > 0


def test_mixed_documents(spark, tmp_path):
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in mixing.run_mix_sources(spark, str(tmp_path)).collect()}
    assert {i: r["size"] for i, r in found.items()} == {i: len(words(t)) for i, t in enumerate(TEXTS)}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found.values())
    assert sum(r["taken"] for r in found.values()) == pytest.approx(1.5 * sum(r["size"] for r in found.values()), abs=3)


def phrases(texts, least, top=2000):
    """Collocations by counting every phrase."""
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            n[lang] += len(own)
            counts[lang].update(tuple(own[i : i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= own[q[i : i + k]]}
        rows = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [1 << 19, 40])
def test_collocations_match_brute_force(spark, no_docs, trie_phrases):
    rng = np.random.default_rng(4)
    common = ["New York", "in the end", "de", "en", "und so weiter", "a b a b a", "don't.", "x\ty", "éa,", "\n", "of", "THE", "\x00", "日本"]
    texts = [(rng.choice(["en", "de", "und", None]), " ".join(rng.choice(common, rng.integers(0, 60)))) for _ in range(300)]
    texts += [("en", None), (None, ""), ("en", "lone " * 3000), *(("fr", t) for t in TEXTS)]
    df = spark.createDataFrame([(None if lang is None else str(lang), t, 1) for lang, t in texts], "lang string, text string, n int")
    found = collocations.collocations(df, least=12, top=50, trie_phrases=trie_phrases)
    assert sorted(tuple(r) for r in found.collect()) == phrases(texts, 12, 50)
    if trie_phrases > 40:
        assert collocations.collocations(no_docs.withColumn("lang", F.lit("en"))).count() == 0


def test_few_documents_send_a_key_with_their_windows(spark):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    texts = texts.withColumn("key", collocations.document_keys(texts))
    found = dict(collocations._count_windows(texts, 1, None).select("n", "key").where("n = 1").groupBy(F.expr("key = -1")).count().collect())
    assert 100 < found[False] < 400 and found[True] == 4000 - found[False]


@pytest.mark.parametrize("named", [1, 3, 1 << 30])
def test_phrases_are_found_whichever_documents_have_keys(spark, monkeypatch, tmp_path, named):
    monkeypatch.setattr(collocations, "NAMED", named)
    texts = [("en", text) for text in ("a b c", "b c", "A b", None, "", "c. a b", "a b c", "only here only here")]
    df = spark.createDataFrame(texts, "lang string, text string")
    df = df.withColumn("key", collocations.document_keys(df))
    found = collocations.candidates(df, 2, 3, str(tmp_path)).select("phrase").collect()
    assert sorted(r.phrase for r in found) == ["a", "a b", "a b c", "b", "b c", "c", "here", "only", "only here"]


def test_texts_are_cut_only_at_breaks():
    texts = pa.array([*TEXTS, "one. two! " * 50, "no breaks " * 50])
    keys = np.arange(len(texts))
    for size in (10, 300, 1 << 20):
        chunks = list(collocations._chunks(texts, keys, size))
        found = defaultdict(bytes)
        for data, own in chunks:
            # A piece without a break stays whole, up to the end of its text.
            assert data[-1] in b".,;:!?\n\r" or texts[int(own[-1])].as_py().encode().endswith(data[-20:].tobytes())
            for key in np.unique(own):
                found[key] += data[own == key].tobytes()
        assert found == {i: (t or "").encode() + b"\n" for i, t in enumerate(texts.to_pylist())}
