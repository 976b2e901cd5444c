"""Document operators against brute force, on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from harmonia.llm import decontaminate, language, repeats, simhash

SCHEMA = "doc_id bigint, text string, lang string, overlap int, n_chars bigint"


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Texts of invented words with copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 8))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(60)
    texts: list[str | None] = [text(rng.randint(1, 150)) for _ in range(40)]
    texts += [texts[3], texts[3], text(20) + passage + text(30), text(5) + "\n" + passage, passage[:190], "é" * 450]
    for _ in range(6):
        near = texts[5].split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    return [*texts, None, "", "  \n ", "A", "one TWO", "%%% 12", texts[7] * 40]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", 7, len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def components(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def test_simhash_groups(docs, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    groups = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == dict(enumerate(zip(prints, groups)))
    assert len({r.component_id for r in rows}) < len(rows)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_one_of_repeated_rows_and_rows_without_id(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = [tuple(r) for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(kept, key=repr) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (3, texts[4])], key=repr)


def test_near_duplicates_sort_texts_once(spark, texts, tmp_path):
    rows = [(i, f"{i} {t}") for i, t in enumerate(texts * 5)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Too little for the documents' ids, but enough for a table without rows.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        kept = simhash.one_of_each_group(spark.read.parquet(f"{tmp_path}/docs"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = re.findall(r"Exchange hashpartitioning\(doc_id#[^\n]*\n(?:[^\n]*(?:Filter|Project|ColumnarToRow|ArrowEvalPython)[^\n]*\n)*[^\n]*FileScan parquet \[doc_id#\d+L,text#", plan)
    assert len(scans) == 1


def test_simhash_splits_a_crowded_anchor(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(2)
    prints = {rng.getrandbits(62) for _ in range(30)} | {1 << a | 1 << b for a in range(31) for b in range(31, 34)}
    prints = sorted(prints)
    nodes = spark.createDataFrame(list(enumerate(prints)), "node bigint, fingerprint bigint")
    from harmonia.llm.grouping import connected_components

    links = connected_components(simhash.fingerprint_links(nodes))
    found = {r.node: r.component for r in links.collect()}
    groups = components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert [found.get(i, i) for i in range(len(prints))] == groups


def repeated_bytes(texts, length, all_copies):
    """For each text which bytes are covered by a string that starts elsewhere too, or earlier."""
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, list[tuple[int, int]]] = {}
    for i, text in enumerate(data):
        for j in range(len(text) - length + 1):
            seen.setdefault(text[j : j + length], []).append((i, j))
    gone = [np.zeros(len(text), bool) for text in data]
    for places in seen.values():
        for i, j in places if all_copies and len(places) > 1 else sorted(places)[1:]:
            gone[i][j : j + length] = True
    return data, gone


@pytest.mark.parametrize("all_copies", [True, False])
@pytest.mark.parametrize("most_runs", [4096, 1])
def test_repeated_passages(docs, texts, all_copies, most_runs, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    data, gone = repeated_bytes(texts, 200, all_copies)
    found = repeats.cut_repeats(docs, all_copies=all_copies, whole_characters=False)
    assert found.columns == [*docs.columns, "cut"]
    for row in found.collect():
        i = row.doc_id
        assert row.cut.n_removed == gone[i].sum(), i
        assert bytes(row.cut.kept) == np.frombuffer(data[i], np.uint8)[~gone[i]].tobytes(), i
        assert row.cut.n_spans == (np.diff(np.append(0, gone[i].astype(int))) == 1).sum()


@pytest.mark.parametrize("most_runs", [4096, 1])
def test_repeated_rows_keep_the_first_copy(spark, texts, most_runs, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    passage = texts[43][-300:]
    rows = [(1, "Before it " + passage + " and after"), (1, "Before it " + passage + " and after"), (2, "Elsewhere " + passage + " once more")]
    found = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.cut.n_removed >= len(passage.encode())) for r in found) == [(1, False), (1, False), (2, True)]
    assert all(r.cut.n_removed == 0 for r in found if r.doc_id == 1)


def test_different_texts_of_one_id_are_cut_apart(spark):
    # Made-up passages; the rows of id 7 share one and differ in length, and one row of id 9 comes twice.
    draw = np.random.default_rng(8)
    one, two, three = ("".join(draw.choice(list("abcdefg "), 400)) for _ in range(3))
    rows = [(7, one + " short"), (7, "long " * 300 + one), (8, two + one), (9, two + three), (9, two + three), (9, None)]
    found = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), all_copies=True).collect()
    left = sorted((r.doc_id, bytes(r.cut.kept).decode().strip()) for r in found)
    assert len(left) == len(rows)
    assert left[0][0] == 7 and left[0][1] == "" and left[1] == (7, "short")
    assert [kept for doc, kept in left if doc == 8] == [""]
    assert [kept for doc, kept in left if doc == 9] == ["", "", ""]


def test_cut_texts_stay_valid(docs, texts):
    rows = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert 3 in rows and rows[3].text == texts[3]
    assert all(r.text is None or "�" not in r.text and r.n_chars == len(r.text) for r in rows.values() if r.text)


def test_longest_factors_by_brute_force():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 99, 300).astype(np.uint8)
    starts = np.arange(0, 280)
    raw = data.tobytes()

    def shared(i, j):
        n = 0
        while n < 20 and max(i, j) + n < len(raw) and raw[i + n] == raw[j + n]:
            n += 1
        return n

    previous, following = repeats.longest_factors(data, starts, 20)
    assert previous.tolist() == [max([shared(i, j) for j in range(i)], default=0) for i in starts]
    assert following.tolist() == [max([shared(i, j) for j in range(i + 1, 280)], default=0) for i in starts]


@pytest.mark.parametrize("index_bytes", [1 << 20, 200])
def test_benchmark_overlap(spark, docs, texts, index_bytes):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(split(texts[0])[:25])), (2, "one two"), (3, None), (4, "..."), (5, texts[42]), (5, texts[42]), (None, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r.overlap for r in decontaminate.benchmark_overlap(docs, benchmark, index_bytes).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for item, item_text in items:
            wanted = split(item_text)
            n = min(10, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            places = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in windows]
            hit.update(k + j for k in places for j in range(n))
            ids |= {str(item)} if places and item else set()
        runs = found[i].hit_words
        assert found[i].n_words == len(words)
        assert {k for a, b in zip(runs[::2], runs[1::2]) for k in range(a, b)} == hit
        assert found[i]["items"] == sorted(ids)
    clean = decontaminate.without_benchmark(docs.drop("overlap"), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i in range(len(texts)) if not found[i].hit_words]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["tha", "ing", "ed", "the", "or"], "bb": ["ça", "eau", "ment", "qui", "oi"], "cc": ["ich", "ung", "ßer", "und", "ei"]}
    row = lambda i, lang: (i, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 80))), lang)
    rows = [row(i, rng.choice(list(parts))) for i in range(600)]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 %%", "bb"), (1003, "the " * 40000, None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id bigint, text string, lang string")
    model = language.train_languages(docs.where("doc_id < 400 or doc_id >= 1000"))
    found = {r.doc_id: r.l for r in docs.select("doc_id", language.language_of(model, F.col("text")).alias("l")).collect()}
    right = [found[i].lang == lang for i, _, lang in rows[400:]]
    assert sum(right) / len(right) > 0.97
    assert [found[i].lang for i in range(1000, 1004)] == ["und", "und", "und", "aa"]
    assert not found[1002].accepted and found[1003].accepted
    assert language.in_known_language(docs).columns == docs.columns


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        simhash.one_of_each_group(empty),
        repeats.without_repeats(empty),
        decontaminate.without_benchmark(empty, benchmark),
        language.in_known_language(empty),
    ):
        assert result.count() == 0 and result.columns == docs.columns
    assert decontaminate.without_benchmark(docs, benchmark).count() == docs.count()
