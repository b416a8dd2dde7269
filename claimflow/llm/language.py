"""Language of a text, by how few phrases of known text in that language it takes to write it.

For each language a suffix automaton holds the words that are most frequent in all of its labelled
texts. A text is cut greedily into the longest phrases that occur there. The fewer phrases it
needs, the more the text is like the language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, stored
from claimflow.llm.words import slices

#: Words in the vocabulary of a language, and letters of a word; longer runs of letters are several words.
VOCABULARY = 4000
WORD = re.compile(r"\S{1,40}")
#: A task passes on its word counts when it has so many.
COUNTERS = 200_000
#: So many letters have a code of their own; rarer ones are written with several of the next codes.
ALPHABET = 63
DIGITS = 16
#: Texts are cut into phrases in blocks of so many characters.
BLOCK = 512
UNKNOWN = "und"
#: A text is in no known language if it takes this many times the phrases per letter of an
#: ordinary text in the nearest one. The first few phrases are free, as short texts vary.
PHRASE_FACTOR = 1.8
FREE_PHRASES = 10


def training_samples(labelled: DataFrame) -> dict[str, str]:
    """The most frequent words of each language as one text, most frequent language first.

    All labelled texts are counted as a whole; only the vocabulary has a fixed size.
    """
    counts = labelled.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    ranked = word_counts(labelled).withColumn("place", F.row_number().over(order)).where(F.col("place") <= VOCABULARY)
    words = {lang: [] for lang, _ in counts}
    for row in ranked.orderBy("lang", "place").collect():
        words[row["lang"]].append(row["word"])
    return {lang: f" {' '.join(found)} " for lang, found in words.items() if found}


def word_counts(labelled: DataFrame) -> DataFrame:
    """lang, word and n, its occurrences in all texts of the language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    found[lang].update(WORD.findall(folded(text)))
                if sum(map(len, found.values())) > COUNTERS:
                    yield _counted(found)
                    found.clear()
        yield _counted(found)

    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    counted = usable.mapInArrow(rows, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _counted(found: dict[str, Counter[str]]) -> pa.RecordBatch:
    rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = (pa.string(), pa.string(), pa.int64())
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], names=["lang", "word", "n"])


def folded(text: str) -> str:
    """Lower case, with one space for each run of characters that are no letters."""
    letters = "".join(x if x.isalpha() else " " for x in text.lower())
    return f" {' '.join(letters.split())} "


def suffix_automaton(text: Iterable[int]) -> list[dict[int, int]]:
    """Transitions by state; paths from state 0 spell exactly the substrings of `text`."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for x in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and x not in moves[at]:
            moves[at][x] = new
            at = link[at]
        if at >= 0:
            to = moves[at][x]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(x) == to:
                    moves[at][x] = copy
                    at = link[at]
        last = new
    return moves


class Recogniser:
    """Counts phrases for many texts and all languages at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = list(samples)
        letters = [ord(x) for x, _ in Counter("".join(samples.values())).most_common()]
        rare = np.arange(max(0, len(letters) - ALPHABET))
        digits = next(k for k in range(1, 9) if DIGITS**k >= len(rare))
        self.width = min(len(letters), ALPHABET) + 1 + (2 * DIGITS if len(rare) else 0)
        #: Codes of each character, and how many it has; one that is in no sample has code 0.
        self.codes = np.zeros((digits, 0x110000), np.uint8)
        self.sizes = np.ones(0x110000, np.uint8)
        self.codes[0, letters[:ALPHABET]] = np.arange(1, len(letters[:ALPHABET]) + 1)
        self.sizes[letters[ALPHABET:]] = digits
        for k in range(digits):
            # The first digit has codes of its own, so a match begins where a letter does.
            first = ALPHABET + 1 + (DIGITS if k else 0)
            self.codes[k, letters[ALPHABET:]] = first + rare // DIGITS**k % DIGITS
        automata = [suffix_automaton(self.encoded([x])[0].tolist()) for x in samples.values()]
        self.roots = np.cumsum([1, *map(len, automata)])[:-1]
        #: Next state by state and letter; 0 where a phrase ends.
        self.moves = np.zeros((1 + sum(map(len, automata)), self.width), np.int32)
        for root, moves in zip(self.roots, automata, strict=True):
            for state, to in enumerate(moves, root):
                for x, target in to.items():
                    self.moves[state, x] = root + target
        self.first = np.where(self.moves[self.roots] > 0, self.moves[self.roots], self.roots[:, None])

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts in a row, and how many each text has."""
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        sizes = self.sizes[letters].astype(np.int64)
        ends = np.r_[0, np.cumsum(sizes)]
        digit = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        edges = ends[np.cumsum([0, *map(len, texts)])]
        return self.codes[digit, np.repeat(letters, sizes)], np.diff(edges)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each folded text (row) in each language (column)."""
        found = np.zeros((len(texts), len(self.languages)), np.int64)
        codes, lengths = self.encoded(texts)
        owner = np.repeat(np.arange(len(texts)), -(-lengths // BLOCK))
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        start = (np.cumsum(lengths) - lengths)[owner] + nth * BLOCK
        size = np.minimum(lengths[owner] - nth * BLOCK, BLOCK)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        moves, width = self.moves.ravel(), self.width
        state = np.tile(self.roots, (len(owner), 1))
        count = np.ones(state.shape, np.int32)
        for step in range(int(size.max(initial=0))):
            live = np.searchsorted(-size, -step, "left")
            x = codes[start[:live] + step]
            to = moves[state[:live] * width + x[:, None]]
            ended = to == 0
            count[:live] += ended
            state[:live] = np.where(ended, self.first[:, x].T, to)
        np.add.at(found, owner, count)
        return found


@lru_cache(maxsize=1)
def _recogniser(samples: tuple[tuple[str, str], ...]) -> Recogniser:
    """One set of automata for all tasks of a Python worker."""
    return Recogniser(dict(samples))


def recognise(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """`docs` rows as doc_id, text_hash, lang_pred, score, letters and phrases.

    The language with the fewest phrases wins, the more frequent one if two tie. The score is
    the share of phrases that it saves against the runner-up; with one language it is 1.
    A null text, or one without letters, is `und` with score 0, as is any text if no language
    has a sample. Letters include the spaces between words; phrases are those in the language that
    wins. Rows are judged one by one by their text alone.
    """
    given = docs.sparkSession.sparkContext.broadcast(tuple(samples.items()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*samples_of(given), UNKNOWN]
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [folded(x or "") for x in part.column("text").to_pylist()]
                pred, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                letters, phrases = np.array([len(x.strip()) for x in texts], np.int64), np.zeros(len(texts), np.int64)
                some = np.array([i for i, x in enumerate(texts) if x.strip()], np.int64)
                if len(some) and len(names) > 1:
                    counts = _recogniser(given.value).phrases([texts[i] for i in some])
                    pred[some] = np.argmin(counts, axis=1)
                    two = np.sort(counts, axis=1)[:, :2]
                    phrases[some] = two[:, 0]
                    score[some] = 1 - two[:, 0] / two[:, 1] if len(names) > 2 else 1.0
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        part.column("text_hash"),
                        pa.array([names[i] for i in pred], pa.string()),
                        pa.array(score),
                        pa.array(letters),
                        pa.array(phrases),
                    ],
                    names=["doc_id", "text_hash", "lang_pred", "score", "letters", "phrases"],
                )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        rows, "doc_id long, text_hash long, lang_pred string, score double, letters long, phrases long"
    )


def without_language(docs: DataFrame) -> DataFrame:
    """doc_id and text_hash of texts without letters, or in none of the languages that `docs` has labels for.

    Every labelled text takes part: the vocabularies come from those that aren't held out, and what is
    ordinary for a language from all that are. Without any of the latter, all texts with letters pass.
    """
    judged = stored(recognise(docs, training_samples(docs.where(~held_out()))), "languages")
    labels = docs.where(held_out() & F.col("lang").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), "lang")
    ordinary = judged.where("letters > 0").join(labels.distinct(), ["doc_id", "text_hash"]).where("lang = lang_pred")
    # Rounded, so that the median of any number of texts counts few different values.
    rates = ordinary.groupBy("lang").agg(F.median(F.expr("round(phrases / letters, 4)")).alias("rate")).collect()
    strange = F.lit(False)
    for lang, rate in rates:
        above = F.col("phrases") - FREE_PHRASES > PHRASE_FACTOR * rate * F.col("letters")
        strange = strange | ((F.col("lang_pred") == lang) & above)
    return judged.where((F.col("letters") == 0) | strange).select("doc_id", "text_hash").distinct()


def samples_of(given) -> list[str]:
    return [lang for lang, _ in given.value]


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by id, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = documents(spark, folder)
    found = recognise(docs, training_samples(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
