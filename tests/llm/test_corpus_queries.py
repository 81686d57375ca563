"""The corpus jobs over a folder of tables against plain versions of what they return.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from attention_curves.llm import queries

ODD = [None, "", " ", "A", "a  b\t C ", "é…, ß\n\nß", "x<|endoftext|> y", "a , b", "\U0001F600", "1, 2", "<P> marked", "　wide space"]
SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(23)
    words = {"aa": "der die das und ist nicht ein mit".split(), "bb": "the and of is not with one that".split()}
    made = [(lang, " ".join(r.choices(words[lang], k=r.randint(3, 120)))) for lang in r.choices(["aa", "bb"], k=120)]
    made += [made[3], (made[4][0], made[4][1].upper()), ("aa", "long " * 30_000)] + [(None, t) for t in ODD]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    rows = [(i, text, lang, "s", 0) for i, (lang, text) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def _rows(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def _encoded(texts, name: str, end: int) -> dict[int, bytes]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes() for i, (_, text) in texts.items()}


def test_token_lengths(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = _rows(queries.token_lengths(spark, folder))
    counts = {i: len(model.encode(text or "")) for i, (_, text) in texts.items()}
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len((texts[i][1] or "").encode()), n, n > 4096) for i, n in counts.items()}
    assert any(r.over_limit for r in found.values())


def test_stored_tokens(spark, folder, texts):
    want, start = {}, 0
    for i, ids in sorted(_encoded(texts, "byte_bpe_50k.json", 0).items()):
        want[i] = (i, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert {i: tuple(r) for i, r in _rows(queries.stored_tokens(spark, folder)).items()} == want


def test_packed_windows(spark, folder, texts):
    ids, covered, windows = _encoded(texts, "word_bpe_49k.json", 1), Counter(), {}
    for r in queries.packed_windows(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) // 4
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        covered.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == Counter((i, k) for i, x in ids.items() for k in range(len(x) // 4))
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048 and (end & end - 1) == 0


def test_language_predictions(spark, folder, texts, tmp_path):
    found = _rows(queries.language_predictions(spark, folder))
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {i for i, r in found.items() if r.held_out} == held_out
    for i, (lang, text) in texts.items():
        letters = any(c.isalpha() for c in text or "")
        assert (found[i].lang_pred == "und") == (not letters) and 0 <= found[i].score <= 1
        assert lang is None or text.startswith("long") or found[i].lang_pred == lang
    # Nothing is learned from documents that are held out.
    rows = [(i, text, "cc" if i in held_out else lang) for i, (lang, text) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {i: r.lang_pred for i, r in _rows(queries.language_predictions(spark, str(tmp_path))).items()} == {i: r.lang_pred for i, r in found.items()}


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for i, (_, text) in texts.items():
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(len(words) - 3, 1))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    while True:
        before = dict(group)
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
        if group == before:
            break
    found = _rows(queries.near_duplicate_groups(spark, folder))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_middles_moved(spark, folder, texts):
    forms = Counter()
    for i, r in _rows(queries.middles_moved(spark, folder)).items():
        text = texts[i][1] or ""
        assert r.n == len(re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text))
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert r.restored_sha256 == digest and (r.output_sha256 == digest) == (r.form == "plain") == (r.prefix_chars is None)
        forms[r.form] += 1
    assert forms["spm"] > forms["psm"] > 0 < forms["plain"]


def test_repeated_passages(spark, folder, texts):
    seen: set[bytes] = set()
    found = _rows(queries.repeated_passages(spark, folder))
    for i, (_, text) in texts.items():
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert tuple(found[i]) == (i, len(data), int(gone.sum()), int((gone[:-1] < gone[1:]).sum() + gone[0]), hashlib.sha256(kept).hexdigest())


def test_license_wording(spark, tmp_path):
    rows = [(1, "Released under the MIT License: see there. Under THE mit license"), (2, None), (3, "cc-by-nc and Apache License, Version 2"), (4, "no license")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = _rows(queries.license_wording(spark, str(tmp_path)))
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {i: tuple(r[c] for c in columns) for i, r in found.items()} == {
        1: (11, 2, 1, 7, "mit"), 2: (0, 0, None, None, ""), 3: (8, 2, 0, 4, "apache-2,cc-by-nc"), 4: (2, 0, None, None, "")}
