"""Document operators against brute force on small rows made up for the tests: nulls, empty and long
texts, repeated rows, ties, empty tables and extra columns with clashing names."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import regflow.llm.near_duplicates as near_duplicates_module
from regflow.llm import queries
from regflow.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from regflow.llm.components import connected_components
from regflow.llm.decontamination import contaminated_documents
from regflow.llm.near_duplicates import near_duplicates
from regflow.llm.repeated_text import LENGTH, _name, _name_zones, repeated_strings, sampled_positions
from regflow.llm.secret_scan import find_secrets, mask_secrets, scan_unseen
from regflow.llm.token_files import _for_plain_words, _WordIds, code_lengths, read_token_files, read_tokenizer, write_token_files
from regflow.session import scratch_path

RNG = np.random.default_rng(5)


def prose(n: int) -> str:
    """Made-up words."""
    return " ".join("".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(n))


BASE = prose(120)
WORDS = BASE.split()
NEAR = " ".join([*WORDS[:60], "changed", *WORDS[61:]])
PASSAGE = " ".join(WORDS[10:40])
TEXTS = [
    None, "", "  \n ", "one two", "one two", BASE, BASE, NEAR, prose(120), prose(3000) + " " + PASSAGE,
    "CUMHURİYETİ, İ! word. İstanbul",
    "naïve  café\n\n  and   ünïcode 漢字 🙂 it's 12345", "a" * 3000,
    # A made-up credential.
    'x password = "abcdefgh12345678" and token: short',
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "ids", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, code string, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_bpe_gives_the_librarys_ids_and_the_text_back(docs, nothing):
    ranks = read_ranks()
    library = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["bytes"]) == text.encode()
    assert encode(nothing, ranks).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    def runs(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(t) for t in TEXTS]
    expected = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                expected[i] = min(expected[i], expected[j])
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [rows[i]["component_id"] for i in range(len(sets))] == expected
    assert [rows[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates(nothing).count() == 0


def test_chains_through_nodes_that_stay_large(spark, monkeypatch):
    """Each text is linked with its nearest neighbours only, so parts of a node hide links."""
    for name, value in {"NODE": 8, "ANCHORS": 2, "LEVELS": 2}.items():
        monkeypatch.setattr(near_duplicates_module, name, value)
    words = prose(500).split()
    chain = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(80)]
    lone = [(100 + i, prose(50)) for i in range(5)]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(chain + lone, "doc_id long, text string"), percent=90).collect()}
    assert found == {**{i: 0 for i, _ in chain}, **{i: i for i, _ in lone}}


def test_chains_of_texts_that_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "HELD", 1000)
    words = prose(500).split()
    chain = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(80)]
    found = near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), percent=90).collect()
    assert {r["component_id"] for r in found} == {0}


def test_copies_at_the_threshold_of_a_large_group(spark):
    """Each copy is linked with the group's texts but with no other copy."""
    words = prose(1004).split()
    group = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(300)]
    copies = [(1000 + i, " ".join([*words[: 20 * i], *prose(96).split(), *words[20 * i + 96 :]])) for i in range(45)]
    found = near_duplicates(spark.createDataFrame(group + copies, "doc_id long, text string").repartition(4)).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != 0] == []


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 101), (101, 100), (None, 3)]
    rows = dict(connected_components(spark.createDataFrame(path, "a long, b long")).collect())
    assert rows == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_passages_are_found_through_substitutions(spark, docs, nothing):
    altered = PASSAGE.upper().split()
    altered[7] = altered[15] = altered[22] = "OTHER"
    bench = spark.createDataFrame([(1, ", ".join(altered), 0), (2, prose(30), 0), (3, None, 0), (4, "too short", 0)], "item_id long, text string, doc_id int")
    found = {r["doc_id"]: r["item_ids"] for r in contaminated_documents(docs, bench).collect()}
    assert found == {i: [1] for i, t in enumerate(TEXTS) if t and PASSAGE in t}
    assert contaminated_documents(nothing, bench).count() == 0
    assert contaminated_documents(docs, bench.limit(0)).count() == 0


def test_only_unseen_contents_are_scanned(docs, nothing):
    findings, ledger = scan_unseen(docs)
    assert ledger.count() == len({t or "" for t in TEXTS})
    assert {r["doc_id"]: len(r["spans"]) for r in findings.collect()} == {i: len(find_secrets(t or "")) for i, t in enumerate(TEXTS)}
    again, new = scan_unseen(docs, ledger)
    assert new.count() == 0
    assert again.filter(F.size("spans") > 0).count() == 2  # the letters a are hexadecimal, too
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    row = masked.filter(F.col("doc_id") == len(TEXTS) - 1).first()
    assert row["text"] == 'x [secret]" and token: short' and row["n_chars"] == len(row["text"])
    assert scan_unseen(nothing)[0].count() == 0
    without_id = mask_secrets(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted(r["text"] or "" for r in without_id.collect()) == sorted(r["text"] or "" for r in masked.collect())


def test_repeated_bytes_match_brute_force(docs, nothing):
    texts = [(t or "").encode() for t in TEXTS]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - LENGTH + 1):
            seen[t[i : i + LENGTH]] = seen.get(t[i : i + LENGTH], 0) + 1
    for r in repeated_strings(docs).collect():
        text = texts[r["doc_id"]]
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                removed[i : i + LENGTH] = True
        assert bytes(text if r["kept"] is None else r["kept"]) == bytes(b for b, gone in zip(text, removed) if not gone)
    assert repeated_strings(nothing).count() == 0


def test_passages_removed_from_rows_that_share_an_id_or_have_none(spark, monkeypatch):
    passage, rest, lone = prose(100), "! " + prose(20), prose(30)
    rows = [(None, passage + rest), (1, passage), (1, lone)]
    monkeypatch.setattr(queries, "read_table", lambda *_: spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in queries.repeated_passages(spark, "").collect()}
    n = len(passage)
    expected = [(None, n + len(rest), n, 1, rest), (1, n, n, 1, ""), (1, len(lone), 0, 0, lone)]
    assert found == {(*r, hashlib.sha256(kept.encode()).hexdigest()) for *r, kept in expected}


def test_token_files_keep_order_and_ids(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(read_tokenizer())
    path = scratch_path(spark, "files")
    write_token_files(docs, read_tokenizer(), path)
    rows = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i]["start"], zlib.crc32(rows[i]["ids"])) == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_code_lengths_are_short_and_limited():
    lengths = code_lengths(np.array([2**i for i in range(20)]), longest=8)
    assert lengths.max() == 8 and (0.5**lengths).sum() == 1
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_plain_words_get_the_librarys_ids():
    library = Tokenizer.from_str(read_tokenizer())
    words = {"word", "Word", "WORD,", "it's", "naïve", "Ünï!", "x", "...", "", "tokens.\"", *WORDS}
    known = _WordIds(read_tokenizer())
    known.learn(words)
    assert known.plain
    assert {w: np.frombuffer(known[w], "<u4").tolist() for w in words} == {w: library.encode(w, add_special_tokens=False).ids for w in words}
    library.normalizer = None  # capitals then have ids of their own
    assert _for_plain_words(library) is None


def test_words_that_differ_by_case_are_encoded_once():
    library = Tokenizer.from_str(read_tokenizer())
    known = _WordIds(read_tokenizer())
    assert known.words("Été ÉTÉ\nété") == ["été"] * 3
    assert known.words("İstanbul ΟΔΟΣ") == ["İstanbul", "ΟΔΟΣ"]  # lower case isn't one letter for one there
    for text in ("Été ÉTÉ, été! µ² ªº ß\xa0ÿ x\tY", "İstanbul ΟΔΟΣ. Word\r\nWORD's", "e\u0301 É \u0345A"):
        words = known.words(text)
        known.learn(set(words))
        assert np.frombuffer(b"".join(known[w] for w in words), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_names_of_zones_are_short_and_tell_zones_apart():
    text = prose(300)
    places = sampled_positions(text.encode())[0].tolist()
    batch = pa.RecordBatch.from_pydict({"code": [1], "text": [text], "places": [places]})
    zones = pa.Table.from_batches(_name_zones(iter([batch]))).to_pylist()
    assert len({z["shared"] for z in zones}) == len(zones) > 1
    assert {len(z[c]) for z in zones for c in ("shared", "whole") if z[c]} == {16}
    assert _name(b"aa", 0, 1, 0) == _name(b"aa", 1, 2, 0) != _name(b"aa", 0, 1, 1)
