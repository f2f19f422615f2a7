"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for letters do
not hide a word.  An Aho-Corasick automaton finds all entries of the lexicon in one
pass; entries are whole words or beginnings of words.  Hits inside an exception phrase
do not count.  The summed weight, normalised by length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.llm.texts import limit_batches, map_batches

# Labelled texts of each label that the lexicon is learned from.
MAX_TOXIC, MAX_CLEAN = 2000, 4000
# An entry is at least so many times likelier in toxic texts than in clean ones.
LEAST_RATIO = 20
LONGEST = 24

# Cyrillic and Greek letters by the Latin letters that they look like.
_LETTERS = str.maketrans("абвгеёзиікмнорстухјѕԁһαβεικνορτυχ",
                         "a6breeзuikmhopctyxjsdhabeikvoptux")
_DIGITS = str.maketrans("0134578", "oieastb")
_NOT_LATIN = re.compile("[Ͱ-ԯ]")
_IN_WORD = re.compile(r"[0-9@$!]+(?=[^\W\d_])")
_AT_END = re.compile(r"(?<=[^\W\d_])[0-9@$!]+")
_WORDS = re.compile(r"[^\W\d_]+")
# Digits and signs at the end of a word that may stand for letters.
MAX_AT_END = 4


def _letters(signs: str) -> str:
    return signs.translate(_DIGITS).replace("@", "a").replace("$", "s").replace("!", "i")


def fold(text: str | None, known: Callable[[str], bool] | None = None) -> str:
    """Lower-case words with one blank around each, look-alikes and digits folded.

    Digits and signs stand for letters where a letter follows in the same word.  At the
    end of a word they may as well be a number or punctuation: there they stand for
    letters only if that makes a ``known`` word and the word without them is not one.
    """
    if not text:
        return " "
    text = text.lower()
    if _NOT_LATIN.search(text):
        text = text.translate(_LETTERS)
    text = _IN_WORD.sub(lambda found: _letters(found[0]), text)

    def end(found: re.Match) -> str:
        word = _WORDS.findall(text, max(0, found.start() - LONGEST - 1), found.start())[-1]
        if len(word) <= LONGEST and not known(word):
            letters = _letters(found[0][:MAX_AT_END])
            for size in range(1, len(letters) + 1):
                if known(word + letters[:size]):
                    return letters[:size] + " "
        return " "

    if known:
        text = _AT_END.sub(end, text)
    return f" {' '.join(_WORDS.findall(text))} "


@dataclass
class Lexicon:
    """Entries with weights, exception phrases, and the curve from density to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -4.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def _entries(self, folded: str) -> Iterator[tuple[int, str]]:
        """Last place and entry of every hit, exceptions too."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in (*self.weights, *self.exceptions):
                self._automaton.add_word(entry, entry)
            self._automaton.make_automaton()
        return self._automaton.iter(folded)

    def knows(self, word: str) -> bool:
        """Whether an entry is the word or its beginning."""
        return any(True for _ in self._entries(f" {word} "))

    def density(self, folded: str) -> float:
        """Logarithm of one and the weight of all hits in a thousand words."""
        if not self.weights:
            return 0.0
        hits, free = [], []
        for end, entry in self._entries(folded):
            place = end - len(entry) + 1, end
            if entry in self.weights:
                hits.append((place, self.weights[entry]))
            else:
                free.append(place)
        if free:
            hits = [(place, weight) for place, weight in hits
                    if not any(a <= place[0] and place[1] <= b for a, b in free)]
        total = sum(weight for _, weight in hits)
        return math.log1p(1000 * total / (folded.count(" ") + 10))

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher is likelier toxic."""
        value = self.offset + self.slope * self.density(fold(text, self.knows if self.weights else None))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def _beginnings(text: str) -> set[str]:
    """Every beginning of three letters or more of every word, and the whole words."""
    found = set()
    for word in set(text.split()):
        if len(word) <= LONGEST:
            found.update(" " + word[:size] for size in range(3, len(word) + 1))
            found.add(f" {word} ")
    return found


def learn_lexicon(toxic: list[str], clean: list[str]) -> Lexicon:
    """Entries that tell the labels apart, and the curve fitted on the same texts.

    An entry counts in as many contexts (its neighbouring words) as it is seen in, so
    copies of one text do not make its rare words look toxic.
    """
    toxic, clean = [fold(t) for t in toxic], [fold(t) for t in clean]
    if not toxic or not clean:
        return Lexicon({})
    least = max(3, len(toxic) // 100)
    counts = Counter()
    for text in toxic:
        counts.update(_beginnings(text))
    counts = {entry: n for entry, n in counts.items() if n >= least}
    other = Counter()
    for text in clean:
        other.update(counts.keys() & _beginnings(text))

    def ratio(entry: str) -> float:
        return ((counts[entry] + 0.5) / (len(toxic) + 1)) / ((other[entry] + 0.5) / (len(clean) + 1))

    marked = {entry for entry in counts if ratio(entry) >= LEAST_RATIO}
    contexts = defaultdict(set)
    for text in toxic:
        words = text.split()
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if " " + word[:3] in marked or f" {word} " in marked or len(word) > 3:
                for entry in marked & {f" {word} ", *(" " + word[:n] for n in range(3, len(word) + 1))}:
                    contexts[entry].add((before, after))
    seen = {entry: len(found) for entry, found in contexts.items() if len(found) >= least}
    chosen: dict[str, float] = {}
    for entry in sorted(seen, key=lambda e: (-seen[e], len(e), e)):
        if any(entry[:n] in chosen for n in range(4, len(entry) + 1)):
            continue
        while True:  # the longest entry that is seen as often
            longer = [e for e in seen if len(e) == len(entry) + 1 and e.startswith(entry)
                      and seen[e] >= 0.97 * seen[entry]]
            if not longer:
                break
            entry = max(longer, key=seen.get)
        chosen[entry] = math.log(ratio(entry)) / math.log(LEAST_RATIO)

    lexicon = Lexicon(chosen, _exceptions(chosen, toxic, clean))
    values = np.array([lexicon.density(t) for t in (*toxic, *clean)])
    labels = np.r_[np.ones(len(toxic)), np.zeros(len(clean))]
    lexicon.slope, lexicon.offset = _fit_curve(values, labels)
    return lexicon


def _exceptions(chosen: dict[str, float], toxic: list[str], clean: list[str]) -> tuple[str, ...]:
    """Pairs of words with an entry that occur in clean texts and hardly in toxic ones."""
    def pairs(texts: list[str]) -> Counter:
        found = Counter()
        for text in texts:
            if not any(entry in text for entry in chosen):
                continue
            words, own = text.split(), set()
            hit = [any(f" {w} ".startswith(e) for e in chosen) for w in words]
            for i in range(len(words) - 1):
                if hit[i] or hit[i + 1]:
                    own.add(f" {words[i]} {words[i + 1]} ")
            found.update(own)
        return found

    fair = {pair: n for pair, n in pairs(clean).items() if n >= 3}
    foul = pairs(toxic) if fair else {}
    return tuple(sorted(pair for pair, n in fair.items() if n > 4 * foul.get(pair, 0)))


def _fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, slightly regularised."""
    design = np.c_[values, np.ones(len(values))]
    weights = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - chance) - 0.01 * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.01 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn a lexicon from labelled documents.

    At most ``MAX_TOXIC`` and ``MAX_CLEAN`` labelled rows are read, in hash order; one
    task learns from them.  Null labels and null texts are left out.  Without rows of
    both labels the lexicon is empty and every text scores the same low value.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter("id IS NOT NULL")
    order = F.xxhash64("id")
    sample = (known.filter("label = 1").orderBy(order).limit(MAX_TOXIC)
              .union(known.filter("label = 0").orderBy(order).limit(MAX_CLEAN)))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .filter("text IS NOT NULL").join(F.broadcast(sample), "id").select("label", "text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_label: dict[int, list[str]] = {0: [], 1: []}
        for batch in batches:
            for label, text in zip(*(column.to_pylist() for column in batch.columns)):
                by_label[label].append(text)
        found = learn_lexicon(by_label[1], by_label[0])
        yield pa.RecordBatch.from_pylist([{
            "weights": list(found.weights.items()), "exceptions": list(found.exceptions),
            "slope": found.slope, "offset": found.offset}], pa.schema([
                ("weights", pa.map_(pa.string(), pa.float64())),
                ("exceptions", pa.list_(pa.string())), ("slope", pa.float64()), ("offset", pa.float64())]))

    row = map_batches(texts.repartition(1), learn, "weights map<string,double>, exceptions"
                      " array<string>, slope double, offset double").first()
    # Without any labelled text there is no batch to learn from.
    return Lexicon(row.weights, tuple(row.exceptions), row.slope, row.offset) if row else Lexicon({})


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text",
                   out_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text, null and empty ones too.

    Rows and other columns stay as they are, but a column named ``out_col`` is
    replaced.  There is no shuffle.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn(out_col, score.asNondeterministic()(F.col(text_col).cast("string")))
