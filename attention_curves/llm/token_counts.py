"""Token counts of whole texts without a shuffle: two look-ups in front of the tokenizer.

A SentencePiece BPE piece never continues past the start of the next word, so a
text's count is the sum over its words.  Most words are settled by a table that
is broadcast once: the words frequent enough to have a piece of their own in the
vocabulary, whose size bounds the table.  The rest go to a bounded cache that
each worker fills by encoding what it misses.
"""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import DataFrame

from attention_curves.llm.batches import map_batches, texts_of
from attention_curves.llm.word_cache import WordCache

SPACE = "▁"  # how the vocabulary writes a space


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frequent_lengths(model_path: str) -> dict[str, int]:
    """Token counts of the vocabulary's own whole words, each as it stands after a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    words = [p[1:] for p in pieces if p[0] == SPACE and p[1:] and SPACE not in p[1:]]
    return dict(zip(words, map(len, model.encode(words, num_threads=1))))


class WordCounter:
    """Counts tokens of texts from the frequent words, a bounded cache and the tokenizer."""

    def __init__(self, model_path: str, frequent: dict[str, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.cache = WordCache(lambda words: map(len, self.model.encode(words, num_threads=1)), frequent)

    def count(self, texts: list[str]) -> list[int]:
        split = [t.split(" ") for t in texts]
        known = self.cache.look_up(split).__getitem__
        # Runs of spaces have pieces of their own, so they are encoded with their text.
        return [len(self.model.encode(t, num_threads=1)) if "" in words or SPACE in t
                else sum(map(known, words)) for t, words in zip(texts, split)]


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it is over ``limit`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored, so they may have
    any name.  A null text counts as empty and has no tokens; repeated rows give
    repeated results; an empty table gives an empty result.  Texts of any length are
    counted whole; words over 64 characters are not kept in the cache.
    """
    path = model_path or tokenizer_path("piece_bpe_32k.model")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    def make():
        counter = WordCounter(path, frequent.value)

        def work(batch):
            n_bytes, n_tokens = [], []
            texts = texts_of(batch)
            for at in range(0, len(texts), 500):
                part = texts[at:at + 500]
                n_bytes += [len(t.encode()) for t in part]
                n_tokens += counter.count(part)
            return batch.column("doc_id"), n_bytes, n_tokens, [n > limit for n in n_tokens]

        return work

    return map_batches(docs.select("doc_id", "text"), make,
                       "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
