"""Classifiers on held-out rows, main text of pages, and nearest neighbours against brute force. All
rows are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from regflow.llm.main_text import extract_main_text, main_text
from regflow.llm.neighbours import nearest_neighbours
from regflow.llm.quality import score_quality
from regflow.llm.toxicity import _add_features, _count_grams, _Model, _Table, score_toxicity


def _texts(rng, n: int, extra) -> list[tuple[int, str, int]]:
    rows, vocabulary = [], ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(200)]
    for i in range(n):
        words = rng.choice(vocabulary, 40).tolist()
        rows.append((i, extra(words, i % 2), i % 2))
    return rows


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = _texts(rng, 400, lambda words, bad: " ".join([*words, *(["zork" + words[0]] if bad else [])]))
    rows += [(1000, None, 0), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("key", F.lit(1))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table, table.filter("doc_id < 300")).collect()}
    right = [(scores[i] >= 0.5) == bool(bad) for i, _, bad in rows if 300 <= i]
    assert np.mean(right) > 0.95
    assert {r["score"] for r in score_toxicity(table, table.limit(0)).collect()} == {0.0}


def test_scoring_looks_words_up_once_for_many_texts():
    """Figures of texts that share words, against each text's own; tables are read a few times in all."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(300)]
    texts = [None, "", "one", *(" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(300)), " "]
    keys = np.unique(rng.integers(-(2**63), 2**63 - 1, 5000))
    table = _Table(keys, rng.normal(size=len(keys)))
    wanted = np.concatenate([keys, keys - 1, keys + 1, [-(2**63), 2**63 - 1]])
    found, values = table.find(wanted)
    assert found.tolist() == np.isin(wanted, keys).tolist() and np.array_equal(values[found], table.values[np.searchsorted(keys, wanted[found])])

    class Counted(_Model):
        calls = 0

        def scores(self, words):
            return np.array([sum(map(ord, w)) % 101 - 50.0 for w in words])

        def pair_scores(self, codes):
            Counted.calls += 1
            return (codes[:-1] % np.uint64(7)).astype(float) - (codes[1:] % np.uint64(5)).astype(float)

    def figures(some):
        batch = pa.RecordBatch.from_pydict({"key": pa.array(range(len(some)), pa.int64()), "text": pa.array(some, pa.string())})
        return [tuple(r.values())[1:] for b in _add_features(Counted(table, table, table))(iter([batch])) for r in b.to_pylist()]

    together = figures(texts)
    assert Counted.calls == 1
    assert together == [figures([text])[0] for text in texts]
    for text, (_, worst, three, _) in zip(texts, together):
        best = sorted((sum(map(ord, w)) % 101 - 50.0 for w in set((text or "").split())), reverse=True)[:3]
        assert (worst, three) == ((best[0], sum(best) / 3) if best else (0.0, 0.0))


def test_toxic_expressions_of_ordinary_words(spark):
    """Made-up texts of one vocabulary: in toxic ones "w3" stands right before "w7", in others never."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in rng.permutation(20) if k != 7]
        after = words.index("w3") + 1
        words.insert(after if i % 2 else (after + 5) % 19, "w7")
        rows.append((i, " ".join(words), i % 2))
    assert all(("w3 w7" in text) == bool(toxic) for _, text, toxic in rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table, table.filter("doc_id < 400")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400]) > 0.95


def test_quality_from_good_examples_only(spark):
    rng = np.random.default_rng(2)
    rows = _texts(rng, 600, lambda words, good: " ".join(words) if good else " ".join(w.upper() + "!!" for w in words))
    table = spark.createDataFrame([*rows, (1000, None, 0)], "doc_id long, text string, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(table, table.filter("quality = 1 AND doc_id < 300")).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(good) for i, _, good in rows if i >= 300]) > 0.95
    assert {r["score"] for r in score_quality(table, table.limit(0)).collect()} == {0.5}


def test_repeated_branches_of_a_site_are_removed(spark):
    page = "<body><div class=x><ul><li>Home<li>About us</ul></div><div><h2>Title {0}</h2><p>Story {0} &amp; more<p>of <i>it</i> {0}</div><div class=foot>All rights</div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(50, None, None), (51, "http://b.example", "")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\n\nStory {i} & more\n\nof it {i}" for i in range(12)}, 50: "", 51: ""}


def test_declared_furniture_and_broken_markup():
    html = "<nav>Menu</nav><article><h1>A</h1><script>var t='</p>'</script><p><b>one<br>two<p>a < b<div class='ad'>Buy</div><section id=comments><p>Nice</section></article><footer>End"
    assert main_text(html, set()) == "A\n\none two\n\na < b"


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[50:90] = x[50]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("code", F.lit(0))
    got: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 300, 50))
    found = 0
    for q, ids in got.items():
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        found += len(set(ids) & set(np.lexsort((np.arange(300), far))[:10].tolist()))
    assert found >= 0.9 * 60
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_stored_copies_of_a_page_change_no_text(spark):
    pages = [(i, f"https://site.test/{i}", f"<div class=menu2>Home</div><div><h1>Title {i}</h1><p>Made-up story {i * 7}</p></div>") for i in range(6)]
    copies = [(100 + i, *pages[0][1:]) for i in range(40)]
    lone = [(200 + i, "https://copies.test/", "<p>Only story</p>") for i in range(8)]

    def texts(rows):
        return {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}

    few, many = texts(pages), texts(pages + copies + lone)
    assert few == {i: f"Title {i}\n\nMade-up story {i * 7}" for i in range(6)}
    assert many == few | {i: few[0] for i, *_ in copies} | {i: "Only story" for i, *_ in lone}


def test_of_equally_near_vectors_the_smallest_ids_are_found(spark):
    """60 vectors that differ, at the same distance from the query."""
    rows = [(0, [1.0] + [0.0] * 60)] + [(i, [1.0] + [float(i == j) for j in range(1, 61)]) for i in range(1, 61)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == list(range(1, 11))


def test_counting_windows_holds_few_words_at_once():
    """One made-up text of 150,000 words from four characters, so that few windows differ."""
    text = " ".join(np.base_repr(i, 4) for i in range(150_000))
    batch = pa.RecordBatch.from_pydict({"text": [text], "label": pa.array([1], pa.int32())})
    tracemalloc.start()
    counts = pa.Table.from_batches(_count_grams(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts["gram"].unique()) == counts.num_rows
    assert peak < 80e6
