"""Language identification: known words first, shorter and shorter letter n-grams for the rest.

A word seen in training is scored by its log frequency in each language. An
unseen word backs off to its longest letter n-grams that are known, and only
when none of a length is known to the next shorter length. The language with
the greatest sum over all words of the text wins.

Defined results: a null text, or one without a letter, is ``und`` with score
0; equal sums go to the first language by name; with nothing to learn from,
every text is ``und``.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import pieces

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
RESULT = "lang string, score double"
Table = tuple[dict[str, int], np.ndarray]


def words_of(text: str) -> Iterator[list[str]]:
    """The lower-case words of a text, in lists of bounded length."""
    for part in pieces(text):
        yield LETTERS.findall(unicodedata.normalize("NFC", part).lower())


def ngrams(word: str, n: int) -> list[str]:
    marked = f"_{word}_"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams by language.

    A table maps its entries to rows of its matrix, one column per language.
    ``max_words`` and ``max_ngrams`` (per length) bound the model's size.
    """

    def __init__(self, languages: list[str], words: Table, grams: dict[int, Table]):
        self.languages, self.words, self.grams = languages, words, grams

    @classmethod
    def fit(
        cls, texts: Iterable[str], languages: Iterable[str],
        max_words: int = 30_000, max_ngrams: int = 20_000, longest: int = 5,
    ) -> LanguageModel:
        counts: dict[str, Counter] = {}
        for text, language in zip(texts, languages, strict=True):
            own = counts.setdefault(language, Counter())
            for words in words_of(text):
                own.update(words)
        names = sorted(counts)
        grams: dict[int, Table] = {}
        for n in range(longest, 0, -1):
            by_language = []
            for name in names:
                own = Counter()
                for word, count in counts[name].items():
                    for gram in ngrams(word, n):
                        own[gram] += count
                by_language.append(own)
            grams[n] = _log_frequencies(by_language, max_ngrams, least=3)
        return cls(names, _log_frequencies([counts[n] for n in names], max_words, least=3), grams)

    def word_score(self, word: str) -> np.ndarray:
        """Log frequency of one word in every language, by backoff where it is unseen."""
        table, logs = self.words
        if word in table:
            return logs[table[word]]
        for n, (table, logs) in self.grams.items():  # from the longest n-grams down
            found = [table[gram] for gram in ngrams(word, n) if gram in table]
            if found:
                return logs.take(found, 0).sum(0) / len(found)
        return np.zeros(len(self.languages), np.float32)


def _log_frequencies(counts: list[Counter], most: int, least: int) -> Table:
    """The commonest entries with their smoothed log frequency in each language, centred."""
    total = Counter()
    for own in counts:
        total.update(own)
    kept = sorted((x for x in total.items() if x[1] >= least), key=lambda x: (-x[1], x[0]))[:most]
    sums = np.array([sum(own.values()) for own in counts], float) + 1
    logs = np.log((np.array([[own[entry] for own in counts] for entry, _ in kept]).reshape(len(kept), len(counts)) + 0.1) / sums)
    logs -= logs.mean(1, keepdims=True) if logs.size else 0
    return {entry: row for row, (entry, _) in enumerate(kept)}, logs.astype(np.float32)


class _Memo(dict):
    """Row numbers of word scores, filled as words are met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.model.word_score(word)
        self[word] = row
        return row


def _identify(model: LanguageModel, text: str | None, memo: _Memo) -> tuple[str, float]:
    sums, letters = np.zeros(len(model.languages)), False
    for words in words_of(text or ""):
        rows = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
        sums += memo.rows.take(rows, 0).sum(0)
        letters = letters or any(c.isalpha() for word in words for c in word)
    if not letters or not model.languages:
        return UNDETERMINED, 0.0
    best = int(sums.argmax())
    return model.languages[best], float(1 / np.exp(np.maximum(sums - sums[best], -700)).sum())


def language_of(text: Column | str, model: LanguageModel, memo_words: int = 300_000) -> Column:
    """A struct (lang, score) for each whole text; score is the posterior of the language.

    Each Python worker remembers the scores of up to ``memo_words`` words.
    """

    @arrow_udf(RESULT)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = _Memo(model)
        for texts in batches:
            found = []
            for text in texts:
                found.append(_identify(model, text.as_py(), memo))
                if len(memo) > memo_words:
                    memo = _Memo(model)
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang", "score"],
            )

    return identify(text)
