"""Operators on documents against brute-force versions, over small rows made up for the tests.

The rows hold nulls, empty texts, repeated rows, exact and near copies, runs that repeat within and across documents,
a long text, and columns whose names the operators use themselves.
"""

import hashlib
import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from speaklake.llm import decontamination, lines, mixing, near_duplicates, quality, repeats, sharding, substrings, suffixes, toxicity
from speaklake.llm.words import ALPHANUMERIC, split_words, text_chunks

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, shard string, bucket int, part int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [a + b for a, b in itertools.product(["ka", "lo", "mé", "ri", "sun", "T"], ["ta", "na", "vi", "ß", "rem", "x"])]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\n"]) for _ in range(n))

    passage, base = prose(90), prose(300)
    near = base.split(" ")
    near[40:42] = ["changed"]
    texts = [None, "", " \n ", "one", "two words", base, base, " ".join(near), base.upper(), passage + prose(100), prose(60) + passage,
             passage + prose(30) + passage, "ab" * 600, "same line\n" * 40, prose(3000), passage[:420], "\n".join(["x1", "y2", "z3", "w4"] * 3)]
    return texts + [prose(rng.randrange(1, 200)) for _ in range(30)]


TEXTS = dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, i, "x", 1, 2) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_word_runs(docs):
    got, seen = by_id(substrings.without_repeated_runs(docs)), set()
    for i, text in TEXTS.items():
        words = WORDS.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k: k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        assert tuple(got[i]) == (i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_repeated_strings(docs):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    count = Counter(d[k: k + 400] for d in data.values() for k in range(len(d) - 399))
    got = by_id(suffixes.without_repeated_strings(docs, digest=True))
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if count[d[k: k + 400]] > 1:
                gone[k: k + 400] = b"\1" * 400
        left = bytes(x for x, g in zip(d, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(got[i]) == (i, len(d), sum(gone), spans, hashlib.sha256(left).hexdigest())


def test_verdicts_compare_whole_fingerprints(spark):
    """Two strings whose fingerprints agree in the lower half only are not the same string; documents 3 and 4 share one."""
    def find(batch):
        doc = batch.column("id").to_numpy()
        key = np.where(doc < 3, doc << 40, 7 << 40).astype(np.uint64) + np.uint64(5)
        yield repeats.Places(key, doc, np.zeros_like(doc), doc * 10)

    found = repeats.matched(repeats.scattered(spark.range(1, 5, numPartitions=4), find, 1, "any"), 1, "any").collect()
    assert sorted(x for r in found for x in np.frombuffer(r.doc, np.int64)) == [3, 4]


def lines_left(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Every pair of equal lines extended both ways; the later run goes if it has three lines or 100 bytes, or is all of both texts."""
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    filled = {i: [(k, x.strip(" ")) for k, x in enumerate(all_lines) if x.strip()] for i, all_lines in split.items()}
    places, gone = {}, {i: set() for i in texts}
    for i, own in filled.items():
        for k, (_, line) in enumerate(own):
            for j, m in places.get(line, []):
                other = filled[j]
                if k and m and own[k - 1][1] == other[m - 1][1]:
                    continue  # found from the run's first line
                n = 1
                while k + n < len(own) and m + n < len(other) and own[k + n][1] == other[m + n][1]:
                    n += 1
                if n >= 3 or sum(len(x.encode()) for _, x in own[k: k + n]) >= 100 or n == len(own) == len(other) and i != j:
                    gone[i] |= set(range(own[k][0], own[k + n - 1][0] + 1))
            places.setdefault(line, []).append((i, k))
    return {i: (i, len(x), len(gone[i]), "\n".join(y for k, y in enumerate(x) if k not in gone[i])) for i, x in split.items()}


def test_repeated_lines(docs):
    assert {i: tuple(r) for i, r in by_id(lines.without_repeated_lines(docs)).items()} == lines_left(TEXTS)


def test_repeated_long_lines_and_short_documents(spark):
    # Texts made up for the test.
    long, half = "a long line " * 9, "half a long line, " * 3
    texts = dict(enumerate([long, f"new\n{long}\nend", "short", "short", "short\nmore", f"{half}\n\n{half}x", f"a\n{half}\n{half}x\nb", f"{half}\nc",
                            "short\nmore", f"p\n{long}\nq", f"p\n{long}\nr", "s\nt\nu\nv", "t\nu\nv\ns", "short\n\n"]))
    got = {i: tuple(r) for i, r in by_id(lines.without_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))).items()}
    assert got == lines_left(texts)
    assert [got[i][3] for i in (1, 3, 6, 8, 10, 12)] == ["new\nend", "", "a\nb", "", "r", "s"]


def shingle_set(text):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def by_doc(groups):
    return {(r["doc"], r["tie"]): (r["n_shingles"], r["component_id"]) for r in groups.collect()}


def test_near_duplicate_groups(docs):
    sets = {i: shingle_set(t) for i, t in TEXTS.items()}
    group = {i: i for i in sets}
    for i, j in itertools.combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            a, b = sorted((group[i], group[j]))
            group = {k: a if g == b else g for k, g in group.items()}
    got = {r["doc"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.duplicate_groups(docs).collect() if r["doc"] >= 0}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id = 9")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_large_families_are_cut(docs, monkeypatch):
    whole = by_doc(near_duplicates.duplicate_groups(docs))
    monkeypatch.setattr(near_duplicates, "TILE", 300)  # so that bands and blocks arise
    assert by_doc(near_duplicates.duplicate_groups(docs)) == whole


def test_signatures_are_small_and_rule_out_no_alike_sets():
    rng = np.random.default_rng(3)
    sets, sizes = [], (1, 4, 9, 40, 255, 257, 1000, 2050, 9000)
    for n in sizes:
        own = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
        sets += [own[:n], own[: -(-80 * n // 100)], own[: n + n // 4], own[n - n // 9: 2 * n - n // 9]]  # two alike, one nearly new
    size = np.array([len(x) for x in sets])
    signature = near_duplicates.signatures(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), len(sets))
    assert all(len(x) <= max(16, n / 8) for x, n in zip(signature, size, strict=True))
    first = np.arange(0, len(sets), 4)
    for other, alike in ((1, True), (2, True), (3, False)):
        for a, b in ((first, first + other), (first + other, first)):
            found = near_duplicates.may_link(size[a], size[b], a, b, signature)
            assert (found if alike else ~found[3:]).all()


def test_benchmark_passages(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    items = {10: TEXTS[9][50:300], 2: "Two, WORDS!", 3: None, 4: "", 5: "never seen anywhere", 6: TEXTS[20]}
    wanted = {}
    for i, t in items.items():
        w = words(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            wanted.setdefault(tuple(w[k: k + 10]), set()).add(str(i))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = by_id(decontamination.with_matches(docs, benchmark))
    clean = []
    for i, t in TEXTS.items():
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in wanted}:
            for k in range(len(w) - n + 1):
                if tuple(w[k: k + n]) in wanted:
                    hit |= set(range(k, k + n))
                    found |= wanted[tuple(w[k: k + n])]
        runs = got[i]["runs"]
        assert {x for a, z in zip(runs[::2], runs[1::2], strict=True) for x in range(a, z)} == hit
        assert (got[i]["n_words"], got[i]["items"]) == (len(w), sorted(found))
        clean += [] if hit else [i]
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()) == clean


def test_matching_passages_needs_little_memory():
    column = pa.array([" ".join(t or "" for t in TEXTS.values())] * 300)
    block = decontamination.block_of(["a"], [TEXTS[5]], decontamination.WINDOW)
    assert column.nbytes > 12_000_000
    tracemalloc.start()
    try:
        for texts in text_chunks(column, decontamination.SHARD_BYTES):
            found = split_words(texts, ALPHANUMERIC, fold=True)
            assert len(decontamination.search(block, found.key, found.row)[0])
        assert tracemalloc.get_traced_memory()[1] < 150_000_000
    finally:
        tracemalloc.stop()


def test_benchmark_in_blocks(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, TEXTS[9][50:300]), (2, "two words"), (3, TEXTS[20])], "item_id long, text string")
    whole = by_id(decontamination.with_matches(docs.select("doc_id", "text"), benchmark))
    blocks = list(decontamination.benchmark_blocks(benchmark, size=1))
    monkeypatch.setattr(decontamination, "benchmark_blocks", lambda *_: iter(blocks))
    assert by_id(decontamination.with_matches(docs.select("doc_id", "text"), benchmark)) == whole


def test_source_mix(docs):
    rows = mixing.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {i: len(WORDS.findall(t or "")) for i, t in TEXTS.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
        assert r["taken"] <= 2 * r["size"] and all(-1e-9 <= p <= 1 for p in r["positions"])
    for own in by_source.values():
        assert sum(r["taken"] for r in own) == int(own[0]["target"])
        assert own[0]["target"] <= 2 * own[0]["source_size"] == 2 * sum(r["size"] for r in own)
    assert abs(sum(own[0]["target"] for own in by_source.values()) - 1.5 * sum(sizes.values())) < 1e-6
    weights = {None: 5.0, "s0": 5.0, "s1": 2.0, "s2": 1.0}  # in turn, the null source last
    free = {own[0]["target"] / weights[s] for s, own in by_source.items() if own[0]["target"] < 2 * own[0]["source_size"]}
    assert max(free) - min(free) < 1e-6
    assert mixing.mixed_corpus(docs).columns == docs.columns
    order = sorted((place, r["doc_id"]) for r in rows for place in r["places"])
    assert [place for place, _ in order] == list(range(sum(len(r["positions"]) for r in rows)))
    assert [i for _, i in order] == [r["doc_id"] for r in mixing.mixed_corpus(docs).collect()]


def test_shards(docs):
    rows = sharding.shard_plan(docs, 4).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in TEXTS.items()}
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    dealt = sharding.sharded_corpus(docs, 4)
    assert dealt.count() == len(TEXTS) and dealt.columns == [c for c in docs.columns if c != "shard"] + ["shard"]


def test_shards_keep_equal_texts_together_up_to_a_whole_shard(spark):
    texts = ["same words"] * 11 + ["also equal"] * 9 + ["very often"] * 20 + [f"other {i:04}" for i in range(60)]
    plan = sharding.shard_plan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    shards = {t: {r["shard"] for r in plan if texts[r["doc_id"]] == t} for t in texts[:40]}
    assert [len(shards[t]) for t in ("same words", "also equal", "very often")] == [1, 1, 2]
    assert max(Counter(r["shard"] for r in plan).values()) <= 14


def test_quality_rules(spark, docs):
    rows = [(i, int(i % 2)) for i in TEXTS]
    got = by_id(quality.quality_report(docs, spark.createDataFrame(rows, "doc_id long, quality int")))
    for i, text in TEXTS.items():
        words, seen, again = WORDS.findall(text or ""), set(), 0
        runs, repeated = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            repeated |= {k, k + 1, k + 2} if runs[tuple(words[k: k + 3])] > 1 else set()
        for line in (text or "").split("\n"):
            again += bool(WORDS.search(line)) and line in seen
            seen.add(line)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated))
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_empty_tables(spark, docs, empty):
    labels, benchmark = spark.createDataFrame([], "doc_id long, quality int, toxic int"), spark.createDataFrame([], "item_id long, text string")
    for result in (substrings.without_repeated_runs(empty), suffixes.without_repeated_strings(empty), lines.without_repeated_lines(empty),
                   near_duplicates.duplicate_groups(empty), decontamination.without_benchmark(empty, benchmark), mixing.mix_plan(empty),
                   sharding.shard_plan(empty), quality.quality_report(empty, labels), toxicity.score_documents(empty, toxicity.fit_scorer(empty, labels))):
        assert result.count() == 0
    assert decontamination.without_benchmark(docs, benchmark).count() == len(TEXTS)
    assert quality.keep_good(docs, labels).count() > 0
