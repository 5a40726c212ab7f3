"""Operators that compare rows of a whole table, against brute force on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import neighbours, packing, passages, similar_texts
from tidemark.llm.components import components
from tidemark.llm.jobs import tokenizer_file
from tidemark.sources.tables import Workspace, write_table


def made_up_text(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies at many distances, a passage that many texts share, and odd rows."""
    draw = random.Random(7)
    rows: list[tuple[int | None, str | None]] = []
    shared = made_up_text(draw, 60)
    for _ in range(12):
        base = made_up_text(draw, 120)
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.random())
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, " ".join(made_up_text(draw, 90) + shared + made_up_text(draw, 40))) for i in range(25)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "Two words"), (204, "two  WORDS"), (205, "a b c d e"), (206, "A b c d e"), (None, "a b c d e")]
    return [*rows, rows[3], rows[3]]


def components_by_hand(rows, width=5, percent=80) -> dict:
    sets, roots = {}, {}
    for i, text in rows:
        words = (text or "").lower().split()
        whole = [tuple(words)] if words else []
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or set(whole)
        roots[i] = i

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)), key=lambda i: (i is None, i))
                roots[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_of_similar_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts], "doc_id long, text string, component_id int")
    found = similar_texts.similar_texts(docs).collect()
    expected = components_by_hand(texts)
    assert len(found) == len(texts)
    for r in found:
        assert (r["n_shingles"], r["component_id"]) == expected[r["doc_id"]]
    assert similar_texts.similar_texts(docs.limit(0)).collect() == []


def test_edited_copies_meet_their_original_first(spark, monkeypatch):
    """Copies with edits of their own are closer to the original than to each other: few pairs are compared."""
    draw = random.Random(11)
    original = made_up_text(draw, 150)
    rows = [(0, " ".join(original))]
    for i in range(1, 61):
        copy = list(original)
        for at in draw.sample(range(150), 3):
            copy[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    compared = []
    similar = similar_texts._similar
    monkeypatch.setattr(similar_texts, "_similar", lambda pairs, *more: compared.append(pairs.count()) or similar(pairs, *more))
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared) < 3 * len(rows)


def test_a_workspace_deletes_only_tables_it_wrote(spark):
    mine = Workspace(spark, "mine")
    mine.write(spark.range(3), "done")
    write_table(spark.range(3), mine.table("other"))
    again = Workspace(spark, path=mine.path)
    again.drop("done", "other")
    assert mine.exists("done")
    mine.drop("done", "other")
    assert not mine.exists("done") and mine.exists("other")


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_passages_of_fifty_words(spark, texts):
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, first_id string")
    found = passages.repeated_passages(docs)
    places = defaultdict(set)
    for i, text in texts:
        words = (text or "").lower().split()
        for k in range(len(words) - 49):
            places[tuple(words[k : k + 50])].add(i)
    again = {i for ids in places.values() for i in ids if i is not None and i != min(ids)}
    rows = found.collect()
    assert again <= {r["doc_id"] for r in rows}
    assert all(r["first_id"] < r["doc_id"] and r["n_words"] >= 50 and r["similarity"] >= 0.8 for r in rows)
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).dropDuplicates(["doc_id"]).collect()}
    clean = {r["doc_id"] for r in rows}
    assert len(left) == len({i for i, _ in texts})
    assert all(left[i] == t for i, t in texts if i not in clean)
    # The passage that 25 texts share stays in one of them alone.
    passage = " ".join(texts[84][1].split()[95:140])
    assert sum(passage in (t or "") for t in left.values()) == 1
    assert passages.repeated_passages(docs.limit(0)).collect() == []


def test_passages_of_which_an_earlier_text_has_parts(spark):
    draw = random.Random(11)
    rows = []
    for _ in range(40):
        shared = made_up_text(draw, 60)
        halves = shared[:30] + made_up_text(draw, 30) + shared[30:]
        for middle in (shared[8:53], halves, shared, shared):
            rows.append((len(rows), " ".join(made_up_text(draw, 50) + middle + made_up_text(draw, 50))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {(r["first_id"], r["doc_id"]) for r in found if r["start"] <= 50 and r["start"] + r["n_words"] >= 110}
    assert {(i + 2, i + 3) for i in range(0, len(rows), 4)} - whole == set()


def test_edited_passages_of_which_an_earlier_text_has_parts(spark):
    draw = random.Random(12)
    rows = []
    for _ in range(40):
        shared = made_up_text(draw, 70)
        edited = shared[:35] + made_up_text(draw, 1) + shared[36:]
        for middle in (shared[14:54], edited, shared):
            rows.append((len(rows), " ".join(made_up_text(draw, 50) + middle + made_up_text(draw, 50))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(i + 1, i + 2) for i in range(0, len(rows), 3)} <= {(r["first_id"], r["doc_id"]) for r in found}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(600, 16)).astype(np.float32)
    x[50] = x[51] = x[52]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1000, None, "x"), (1100, [0.0] * 16, "x"), (1200, [float("nan")] * 16, "x"), (1300, [None] * 16, "x"), (None, [1.0] * 16, "x"), rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 50))
    hits = 0
    for q, got in found.items():
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(600), far))[:10].tolist()
        hits += len({i for i, _ in got} & set(best))
        assert len(got) == 10 and all(abs(far[i] - s) < 1e-9 for i, s in got)
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[50]][:2] == [51, 52]


def test_smallest_ids_of_many_equal_vectors(spark):
    x = np.random.default_rng(3).normal(size=(3000, 8))
    x[::2] = x[0]
    order = np.random.default_rng(4).permutation(3000).tolist()
    vectors = spark.createDataFrame([(i, x[i].tolist()) for i in order], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 500 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found == {q: [i for i in range(0, 24, 2) if i != q][:10] for q in range(0, 3000, 500)}


def test_few_vectors_return_all_candidates(spark):
    vectors = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, vectors.where("vec_id = 0")).count() == 3
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).collect() == []


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(100 + i, [float(i)] * n) for i, n in enumerate((1, 1, 3, 3, 5, 7), 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors, k=2).collect()
    assert {r.query_id for r in found} == {r.vec_id for r in found} == set(range(20)) and len(found) == 40


def test_local_search_fills_sequences():
    lengths = np.array([6, 5, 5, 4])
    assert len(packing.search([[0], [1], [2], [3]], lengths, 10)) == 2
    draw = np.random.default_rng(4)
    lengths = draw.integers(1, 100, 800)
    start = packing.best_fit(lengths, 100)
    bins = packing.search([list(b) for b in start], lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(800))
    assert max(lengths[b].sum() for b in bins) <= 100
    assert len(bins) <= len(start) <= 1.03 * max(lengths.sum() / 100, (lengths > 50).sum()) + 1


def test_packed_documents(spark, texts):
    long_text = " ".join(made_up_text(random.Random(1), 4000))
    docs = spark.createDataFrame([*texts, (999, long_text)], "doc_id long, text string")
    made = packing.tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), size=512)
    packed = packing.pack(made.withColumn("offset", F.lit("x")), size=512, group_rows=50).toPandas()
    assert len(packed) == made.count()
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert rows["length"].sum() <= 512
    own = packed[packed["doc_id"] == 999].sort_values("piece")
    assert (own["length"].iloc[:-1] == 512).all() and (own["ids"].str.len() == own["length"] * 4).all()
    # No two pieces longer than half a sequence fit together.
    least = max(packed["length"].sum() / 512, (packed["length"] > 256).sum())
    assert packed["sequence_id"].nunique() <= 1.05 * least + 2
    assert packing.pack(made.limit(0)).collect() == []


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    work, sizes = Workspace(spark, "stages"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, write_table(stage(spark, docs, sf001), work.table(name))
        assert docs.columns == before.columns
        sizes[name] = docs.count()
    assert 0 < sizes["repeated_passages"] <= sizes["near_duplicates"] < sizes["quality_rules"] < sizes["toxicity"]
    assert docs.join(labels.where("toxic = 1"), "doc_id").count() <= 0.15 * labels.where("toxic = 1").count()
