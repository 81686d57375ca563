"""Fill-in-the-middle texts, stream packing and hard negatives against plain versions.  All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attention_curves.llm import fill_in_middle, hard_negatives, stream_packing, token_counts, word_cache, word_ids

ODD = [None, "", " ", " \n", "a", "a ", " é", "ß😀 x\x0b가 ", "a <S> b", "<P", "x <M", "é" * 3000, "word " * 9000, "İ Σ. don't '9½", "x<|endoftext|>y <|startoftext|> z", "\x1c \x85a\xa0b"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    made = ["".join(r.choice(["a", "bé", "😀", " ", "\n", "  ", "cd.", "<", "P>"]) for _ in range(r.randint(0, 400))) for _ in range(150)]
    return dict(enumerate(ODD + made, -3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "n") for i, t in texts.items()], "doc_id long, text string, n string").repartition(3).cache()


@pytest.mark.parametrize("unit, pattern", [("words", r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), ("characters", r"(?s:.)")])
def test_middles_move_as_in_a_plain_version(docs, texts, unit, pattern):
    made = fill_in_middle.rearrange(docs, unit=unit).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
    forms = set()
    for row in made.collect():
        text = texts[row.doc_id] or ""
        units, h = re.findall(pattern, text), hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            want = "plain", None, None, text
        elif h4 % 100 < 80:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.back) == (len(units), *want, text)
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_places_in_characters_and_bytes():
    text = "aé😀b가"
    index = fill_in_middle.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(6)])
    assert index.characters(places).tolist() == [*range(6)] and index.bytes(np.arange(6)).tolist() == places.tolist()


@pytest.mark.parametrize("kind, name", [(word_ids.SpacelessEncoder, "word_bpe_49k.json"), (word_ids.SpacedEncoder, "byte_bpe_50k.json")])
def test_ids_from_words_equal_those_of_whole_texts(texts, kind, name):
    r, encoder = random.Random(8), kind(token_counts.tokenizer_path(name))
    pieces = ["a", "Bé", "é.", "\u0301", " ", " ", " ", "\n", "\t", "'s", "1", "½", "\xa0", "<|endoftext|>", "!", "\x1f", "İ", "Σ"]
    made = ["".join(r.choices(pieces, k=r.randint(1, 25))) for _ in range(3000)] + [t or "" for t in texts.values()]
    for text, found in zip(made, encoder.encode(made)):
        assert found == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes(), text


@pytest.mark.parametrize("size", [16, 2048])
def test_packed_pieces_hold_every_token_once(docs, texts, size):
    tokenizer = Tokenizer.from_file(token_counts.tokenizer_path("word_bpe_49k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], np.uint32) for i, t in texts.items()}
    sequences, pieces = {}, {}
    for r in stream_packing.pack_documents(docs, size).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert bytes(r.ids) == piece.tobytes() and r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for places, lengths in ((sequences, {size, *(1 << k for k in range(11))}), (pieces, None)):
        for key, found in places.items():
            ends = np.cumsum([n for _, n in sorted(found)]).tolist()
            assert [a for a, _ in sorted(found)] == [0, *ends[:-1]]
            assert ends[-1] in lengths if lengths else ends[-1] == len(ids[key])


def test_a_document_goes_where_the_sum_of_squares_is_least():
    r, packer, size = random.Random(6), stream_packing.Packer(12), 12
    for _ in range(300):
        counts = {level: len(found) for level, found in enumerate(packer.open) if found}
        length = r.randint(1, 11)

        def cost(level):
            after = dict(counts)
            if level:
                after[level] -= 1
            after[level + length] = after.get(level + length, 0) + 1
            return sum(n * n for at, n in after.items() if at < size), -level

        assert packer.level(length) == min((x for x in [0, *counts] if x + length <= size), key=cost)
        list(packer.add(1, bytes(4 * length)))


def test_copies_that_fit_no_window_together_stay_bounded():
    packer = stream_packing.Packer(100, most_open=8)
    full = [s for i in range(1000) for s in packer.add(i, bytes(4 * 70))]
    assert packer.n_open <= 8 and len(full) >= 690
    rest = [sum(len(p[2]) // 4 for p in s) for s in packer.finish()]
    assert 100 * len(full) + sum(rest) == 70_000 and all(n == 100 or n.bit_count() == 1 for n in rest)


def test_a_word_cache_forgets_long_and_rare_words():
    asked = []
    cache = word_cache.WordCache(lambda words: asked.extend(words) or map(len, words), {"fixed": 0}, words=50)
    for i in range(40):
        words = ["common", "fixed", "", "x" * 1000, *(f"{i}-{j}" for j in range(10))]
        found = cache.look_up([words])
        assert [found[w] for w in words[:4]] == [6, 0, 0, 1000] and len(found) <= 66
    assert asked.count("common") == 1 and asked.count("x" * 1000) == 40 and "fixed" not in asked


def plain_negatives(rows):
    rows = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for anchor in (i for i in rows if i % 10 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(rows[anchor][1], v)), i) for i, (_, v) in rows.items() if i != anchor)
        for most, positive in [x for x in ranked if rows[x[1]][0] == rows[anchor][0]][:5]:
            near = [x for x in ranked if rows[x[1]][0] != rows[anchor][0] and -80 * most <= -100 * x[0] <= -100 * most][:5]
            yield from ((anchor, positive, rank, i, -most, -score) for rank, (score, i) in enumerate(near, 1))


@pytest.mark.parametrize("scale", [1, 1e4])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 5))
    rows = [(i, [float(x) for x in np.float32(scale * (centres[i % 6] * r.choice([0.2, 1]) + 0.2 * r.normal(size=5)))], int(r.integers(0, 3))) for i in range(400)]
    rows += [(i + 400, v, (label + 1) % 3) for i, v, label in rows[:60]]  # equal scores
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")], 1), (1030, [float("inf")], 1), (1040, [1.0], None), (None, [1.0], 1),
             (1050, [], 1), (1060, [0.0] * 5, 2), (1070, [0.5, 0.1], 0)]
    vectors = spark.createDataFrame([(*row, 1.0) for row in rows + rows[:30]], "vec_id long, embedding array<float>, label int, score double")
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 25)
    got = [tuple(x) for x in hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(plain_negatives(rows)) and len(got) > 500
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_score_bounds_hold_and_rule_vectors_out():
    r = np.random.default_rng(4)
    codes = np.repeat(r.normal(size=(8, 20)), 100, axis=0) * 300 + r.normal(size=(800, 20)) * 10
    codes = np.floor(codes * r.uniform(0.5, 2, (800, 1)))
    norms = np.linalg.norm(codes, axis=1)
    vectors = hard_negatives.Vectors(np.arange(800), np.zeros(800), codes, hard_negatives._angles(codes, norms, hard_negatives._directions(codes)), norms)
    apart = 0
    for at in range(0, 800, 50):
        least, most = hard_negatives.score_bounds(vectors, vectors[at:at + 50])
        found = hard_negatives.scores(vectors, vectors[at:at + 50])
        assert (found >= least[:, None]).all() and (found <= most[:, None]).all()
        apart += (most < 0.8 * norms ** 2).sum()
    assert apart > 8000


def test_scores_of_very_long_vectors_are_exact():
    codes = np.full((2, 64), hard_negatives.LARGEST - 1.0)
    codes[1, 0] = -1
    norms = np.linalg.norm(codes, axis=1)
    vectors = hard_negatives.Vectors(np.arange(2), np.arange(2), codes, np.zeros((2, 0)), norms)
    wanted = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in codes] for x in codes]
    assert hard_negatives.scores(vectors, vectors).tolist() == wanted
