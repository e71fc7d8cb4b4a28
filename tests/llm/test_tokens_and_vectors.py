"""Token ids against the SentencePiece library, vector codes and resampling against brute-force versions."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from speaklake.llm import pieces, resampling, vector_codes

# Texts made up for the tests: blanks of all kinds, characters without a piece, long runs without a blank.
ALPHABET = " ▁aeioutsh\n\té日語한ß\x00😀1230̀.,"
TEXTS = [None, "", " ", "  two  blanks ", "a" * 900, "日本語" * 300, "x" * 40 + " " * 40, "word " * 3000,
         *("".join(random.Random(i).choices(ALPHABET, k=i % 70)) for i in range(400))]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_and_texts_equal_the_library(spark, library):
    rows = spark.createDataFrame([(i % 300, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)
    model = pieces.default_model()
    got = pieces.with_texts(pieces.with_ids(rows, model), model)
    assert got.columns == ["doc_id", "text", "ids", "decoded"] and got.where("false").count() == 0
    found = got.collect()
    assert len(found) == len(TEXTS)
    for r in found:
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids)
    assert pieces.with_ids(rows.where("false"), model).count() == 0


def test_decoding_of_any_ids(library):
    with open(pieces.default_model(), "rb") as file:
        vocabulary = pieces.pieces_of(file.read())
    rng = random.Random(3)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randrange(8))]
        assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def codes_by_brute_force(rows):
    rows = sorted([(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)])
    parts = np.array([v for _, v in rows]).reshape(len(rows), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        far = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        code = far.argmin(-1)
        if turn < 6:
            for p in range(8):
                for e in set(code[:, p].tolist()):
                    own = parts[code[:, p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return sorted((i, bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip(rows, code, far.min(-1).sum(-1), strict=True)), books


def test_vector_codes(spark):
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.3))) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [None] * 16), (303, [math.nan] * 16), (304, [0.0] * 15 + [math.inf]), rows[7], rows[7], (305, rows[9][1])]
    table = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows], "vec_id long, embedding array<float>, label int, code string").repartition(4)
    coded, books = vector_codes.compressed(table)
    want, want_books = codes_by_brute_force(rows)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == want
    assert books.tolist() == want_books.tolist()
    sums = vector_codes.with_group_sum(coded, "label", "error", "total", "vec_id").collect()
    assert len(sums) == len(want)
    for r in sums:
        assert r["total"] == sum(e for i, _, e in want if (i % 3 or None) == r["label"])
    few, books = vector_codes.compressed(table.where("vec_id < 3"))
    assert few.count() == 3 and books.shape == (8, 3, 2)
    assert vector_codes.compressed(table.where("vec_id = 300"))[0].count() == 0


def resampled_by_brute_force(docs, target):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def hashed(text):
        return [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))]

    s, t = (np.bincount([x for text in texts for x in hashed(text)], minlength=10000).tolist() for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t, strict=True)]
    out = []
    for i, text in docs:
        found, h = hashed(text), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x] for x in found)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(fit[: 10 * len(fit) // 100]):
        r[4] = rank + 1
    return sorted(map(tuple, out))


def test_resampling(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "ÉTÉ", "straße", "x1", "zeta", "日本", "no"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(500)] + [(500, None), (501, ""), (502, "beta " * 5000)]
    target = ["beta x1 beta", None, "", "Zeta-beta"]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, resampling.resampled(table, wanted).collect())) == resampled_by_brute_force(docs, target)
    assert resampling.resampled(table.where("false"), wanted).count() == 0


def test_ranks_with_ties_and_repeated_rows(spark):
    rows = [(i % 90 or None, (i * 7) % 5) for i in range(400)]
    got = resampling.ranked(spark.createDataFrame(rows, "doc_id long, score long").repartition(7)).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 401))
    got = [(-r["score"], r["doc_id"] or 99) for r in sorted(got, key=lambda r: r["rank"])]
    assert got == sorted(got)
