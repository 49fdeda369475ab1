"""Find licence notices in documents: fixed phrases and compiled licence templates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.license_templates import TEMPLATES, WORD, compile_template
from listlens.llm.spans import NON_LETTERS, Words, find_words, text_blocks, word_hash

#: Phrases that count wherever their words stand next to each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
    " base_labels string, labels string, score double"
)


def phrase_starts(words: Words, phrase: str) -> np.ndarray:
    """Indexes of the words where the phrase starts, within one text each."""
    codes = [np.uint64(word_hash(w)) for w in phrase.split()]
    at = np.flatnonzero(words.hashes == codes[0])
    for i, code in enumerate(codes[1:], 1):
        at = at[at + i < len(words.hashes)]
        at = at[words.hashes[at + i] == code]
    text = np.searchsorted(words.first, at, "right")
    return at[text == np.searchsorted(words.first, at + len(codes) - 1, "right")]


def _scanner(phrases: dict[str, str], templates: list[tuple[str, str]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    automata = [compile_template(*t) for t in templates]

    def template_matches(words: Words) -> list[tuple[int, str, int]]:
        """Text number, label and words taken of each template's matches."""
        found = []
        for automaton in automata:
            firsts = np.array([word_hash(w) for w in automaton.first_words()], np.uint64)
            most = len(automaton.moves)
            for start in np.flatnonzero(np.isin(words.hashes, firsts)).tolist():
                text = int(np.searchsorted(words.first, start, "right")) - 1
                end = min(start + most, int(words.first[text + 1]))
                span = words.data[words.starts[start] : words.ends[end - 1]].tobytes().decode("utf-8", "replace")
                if taken := automaton.longest_match(WORD.findall(span.translate(_LOWER))):
                    found.append((text, automaton.label, taken))
        return found

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, data, at in text_blocks(batch.column(1)):
                words = find_words(data, at, NON_LETTERS)
                places: dict[int, list[tuple[int, str]]] = {}
                covered: dict[int, int] = {}
                labels: dict[int, set[str]] = {}
                for phrase, label in phrases.items():
                    for start in phrase_starts(words, phrase).tolist():
                        text = int(np.searchsorted(words.first, start, "right")) - 1
                        places.setdefault(text, []).append((start - int(words.first[text]), label))
                        covered[text] = max(covered.get(text, 0), len(phrase.split()))
                for text, label, taken in template_matches(words):
                    labels.setdefault(text, set()).add(label)
                    covered[text] = max(covered.get(text, 0), taken + 5)
                for text, n_words in enumerate(words.counts.tolist()):
                    own = places.get(text, [])
                    base = {label for _, label in own}
                    starts = [start for start, _ in own]
                    rows.append((
                        n_words, len(own), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                        ",".join(sorted(base | labels.get(text, set()))), 1 - 0.8 ** covered.get(text, 0)))
            columns = zip(*rows, strict=True) if rows else [()] * 7
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(columns, kinds, strict=True))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return scan


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def scan_licenses(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Look for licence phrases and notices in every whole text.

    Returns a row per input row: doc_id; n_words; n_base, the places where the words of a
    phrase stand next to each other; first_word and last_word, the smallest and largest
    index of such a place's first word; base_labels, the phrases' labels; labels, these
    and the labels of the templates whose mandatory wording is there, both distinct,
    sorted and joined by commas; score, from 0 without a notice towards 1 the longer the
    longest matched wording is, a template's match weighing more than a phrase's.

    A null text is an empty one: no words, no labels, score 0. Null ids are kept.
    """
    return documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _scanner(phrases, templates), SCHEMA)
