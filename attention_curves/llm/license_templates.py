"""License wording in texts, by template automata.

A template's optional and replaceable regions are compiled into an automaton over
words.  It accepts a passage only if the mandatory wording matches word for word;
an optional region may be missing, a replaceable one may hold any words.  One pass
over a text follows all places where a match may have begun.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from attention_curves.llm.batches import map_batches, plain_words, utf8_of
from attention_curves.llm.license_texts import TEMPLATES

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_MARKUP = re.compile(r"(<<.*?>>)", re.S)


@dataclass
class Automaton:
    """State i reads ``words[i]`` and goes on to i + 1; a state in ``loops`` also reads any word and stays.

    ``skips[i]`` are states reached without a word.
    """
    words: list[bytes]
    loops: set[int]
    skips: dict[int, list[int]]
    anchor: bytes  # the longest unbroken mandatory wording, which any match holds

    def __post_init__(self):
        self.after = [self._reach(i) for i in range(len(self.words) + 1)]

    def _reach(self, state: int) -> list[int]:
        found = [state]
        for s in found:
            found += [t for t in self.skips.get(s, ()) if t not in found]
        return found

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        """First word and end of matches; of those that end at a word the shortest.

        States hold where their match began.  The latest beginning wins, so there are
        never more of them than states, however long a text is.
        """
        found, active, last = [], {}, len(self.words)
        firsts = {self.words[s] for s in self.after[0] if s < last}
        for at, word in enumerate(words):
            if not active and word not in firsts:
                continue
            now: dict[int, int] = {}
            for state, begun in [*active.items(), *((s, at) for s in self.after[0])]:
                if state in self.loops and begun < at:
                    now[state] = max(begun, now.get(state, -1))
                if state < last and self.words[state] == word:
                    for s in self.after[state + 1]:
                        now[s] = max(begun, now.get(s, -1))
            if last in now:
                found.append((now.pop(last), at + 1))
            active = now
        return found


def compile_template(template: str) -> Automaton:
    """Build the automaton of a template; see ``license_texts`` for the markup."""
    words: list[bytes] = []
    loops: set[int] = set()
    skips: dict[int, list[int]] = {}
    begun: list[int] = []
    runs: list[list[bytes]] = [[]]
    for part in _MARKUP.split(template):
        if part.startswith("<<beginOptional"):
            begun.append(len(words))
        elif part.startswith("<<endOptional"):
            skips.setdefault(begun.pop(), []).append(len(words))
        elif part.startswith("<<var"):
            loops.add(len(words))
        else:
            found = plain_words(part.encode())
            words += found
            if not begun:
                runs[-1] += found
                continue
        if runs[-1]:
            runs.append([])
    if begun:
        raise ValueError("an optional region of the template has no end")
    if {0, len(words)} & loops:
        raise ValueError("a template begins and ends with wording of its own")
    return Automaton(words, loops, skips, b" " + b" ".join(max(runs, key=len)) + b" ")


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers where a phrase stands in words joined by, and enclosed in, single spaces."""
    found, at, number, last = [], joined.find(phrase), 0, 0
    while at >= 0:
        number, last = number + joined.count(b" ", last, at), at
        found.append(number)
        at = joined.find(phrase, at + 1)
    return found


class Scanner:
    """Finds phrases and template matches in texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(b" " + b" ".join(plain_words(p.encode())) + b" ", label) for p, label in phrases.items()]
        self.templates = [(compile_template(t), label) for label, t in templates.items()]

    def scan(self, text: bytes) -> tuple:
        words = plain_words(text)
        joined = b" " + b" ".join(words) + b" "
        places, base, labels, covered = [], set(), set(), set()
        for phrase, label in self.phrases:
            if found := _places(joined, phrase):
                places += found
                base.add(label)
                covered.update(i for at in found for i in range(at, at + phrase.count(b" ") - 1))
        for automaton, label in self.templates:
            for start, stop in automaton.matches(words) if automaton.anchor in joined else ():
                labels.add(label)
                covered.update(range(start, stop))
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), len(covered) / max(len(words), 1))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """License wording in each text: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places where a phrase's words stand in a row, and
    ``first_word`` and ``last_word`` are the first and last of them.  ``labels``
    adds the templates found.  ``score`` is the share of the text's words that
    belong to license wording.

    A null text counts as empty: no words, no labels, score 0.  Repeated rows are
    repeated; other columns are ignored; an empty table gives an empty result.  Very
    long texts take time in proportion to their length.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES

    def make():
        scanner = Scanner(phrases, templates)

        def work(batch):
            return batch.column("doc_id"), *(zip(*map(scanner.scan, utf8_of(batch))) if batch.num_rows else [()] * 7)
        return work

    return map_batches(docs.select("doc_id", "text"), make,
                       "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
