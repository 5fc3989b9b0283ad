"""Toxicity by a weighted grammar over the clauses of a text.

Words become symbols: insults, threats, targets, negations and verbs of speech.
Small transducers rewrite the symbols of a clause one after another: a negated
or reported insult is milder, one beside its target is worse, and a threat
needs a target.  They are composed into one machine, whose final symbols have
weights.  Which words insult, and how strongly, is learned from labelled texts,
also by their first letters, since endings vary.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.labelled_rows import labelled_sample
from chatlens.llm.word_arrays import Words, by_slices, text_bytes

#: At most so many labelled documents are used to learn insults and the scale of the scores.
TRAINING_DOCUMENTS = 20_000
#: Insults are recognised by a whole word or by its first bytes.
STEMS = (None, 5, 6, 7, 8)
#: A word insults if chance would favour toxic documents so much with a probability of at most e^-12.
EVIDENCE = 12.0

THREATS = "kill hurt destroy punish töten verletzen tuer frapper matar golpear".split()
TARGETS = "you your he she they du ihr sie tu vous il elle tú usted ellos".split()
NEGATIONS = "not never isn't aren't nicht kein keine pas jamais nunca jamás".split()
SPEECH = "said says wrote quoted sagte schrieb dit écrit dijo escribió".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, MILD, AIMED, MENACE = range(9)
#: By how much the weight of a word counts for the symbol that the grammar leaves of it.
WEIGHTS = {INSULT: 1.0, AIMED: 1.5, MILD: 0.6, MENACE: 1.5}
THREAT_WEIGHT = 2.0

_BYTES = np.arange(256)
_CLAUSE_END = np.isin(_BYTES, [ord(each) for each in ".,;:!?\n"])
_NO_WORD = (_BYTES < 128) & ~np.isin(_BYTES, [ord(each) for each in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'"])


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols one by one; state 0 begins, and moves that aren't listed keep state and symbol."""

    states: int
    moves: dict[tuple[int, int], tuple[int, int]]

    def move(self, state: int, symbol: int) -> tuple[int, int]:
        return self.moves.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """The transducer that does the work of this one and then of ``other``."""
        moves = {}
        for (mine, others), symbol in product(product(range(self.states), range(other.states)), range(9)):
            to_mine, between = self.move(mine, symbol)
            to_other, last = other.move(others, between)
            moves[mine * other.states + others, symbol] = (to_mine * other.states + to_other, last)
        return Transducer(self.states * other.states, moves)


NEGATED = Transducer(2, {(0, NEGATION): (1, NEGATION), (1, INSULT): (0, MILD), (1, THREAT): (0, OTHER)})
REPORTED = Transducer(2, {(0, REPORT): (1, REPORT), (1, INSULT): (1, MILD), (1, THREAT): (1, OTHER)})
AIM = Transducer(3, {
    (0, TARGET): (1, TARGET), (2, TARGET): (1, MENACE), (1, INSULT): (0, AIMED), (0, THREAT): (2, THREAT), (1, THREAT): (2, THREAT)})
GRAMMAR = NEGATED.then(REPORTED).then(AIM)


def clause_weight(symbols: list[int], weights: list[float], grammar: Transducer = GRAMMAR) -> float:
    """What the grammar finds in one clause, given its words' symbols and own weights."""
    state, total = 0, 0.0
    for symbol, weight in zip(symbols, weights):
        state, left = grammar.move(state, symbol)
        total += WEIGHTS.get(left, 0.0) * (THREAT_WEIGHT if left == MENACE else weight)
    return total


def _word_hashes(words: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(words))
    return Words.of(data, bounds, _NO_WORD).hashes()


@dataclass(frozen=True)
class ToxicGrammar:
    """Learned insults, as sorted marks with their weights, and how to turn a text's weight into a score."""

    marks: np.ndarray
    mark_weights: np.ndarray
    scale: np.ndarray

    def weights(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(summed weight of each text's clauses, number of its words)."""
        data, bounds = text_bytes(texts)
        words = Words.of(data, bounds, _NO_WORD)
        hashes = words.hashes()
        symbols = np.full(len(hashes), OTHER, dtype=np.int8)
        for symbol, listed in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, SPEECH), (THREAT, THREATS)):
            symbols[np.isin(hashes, _word_hashes(listed))] = symbol
        own = np.zeros(len(hashes))
        for marks in _word_marks(words, hashes) if len(self.marks) else ():
            place = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
            own = np.maximum(own, np.where(self.marks[place] == marks, self.mark_weights[place], 0))
        symbols[own > 0] = INSULT
        ends = np.union1d(np.searchsorted(words.first, np.flatnonzero(_CLAUSE_END[data])), words.bounds)
        found = np.unique(np.searchsorted(ends, np.flatnonzero((symbols == INSULT) | (symbols == THREAT)), side="right"))
        total = np.zeros(len(texts))
        for clause in found.tolist():
            clause = slice(ends[clause - 1], ends[clause])
            weight = clause_weight(symbols[clause].tolist(), own[clause].tolist())
            total[np.searchsorted(words.bounds, clause.start, side="right") - 1] += weight
        return total, np.diff(words.bounds)

    def scores(self, texts: pa.Array) -> pa.Array:
        """How likely each text is toxic, from 0 to 1."""
        return pa.array(1 / (1 + np.exp(-np.clip(_evidence(*self.weights(texts)) @ self.scale, -50, 50))))


def _evidence(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What a score depends on: longer texts hold more words that look like insults by chance."""
    return np.stack([weight, weight / np.log(n_words + 10), np.ones(len(weight))], axis=1)


def _word_marks(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """For each kind of stem, a mark of every word; words too short for a stem have the same one."""
    marks = []
    for kind, length in enumerate(STEMS):
        stems = hashes if length is None else np.where(words.last - words.first >= length, words.hashes(length), np.uint64(0))
        marks.append(((stems & ~np.uint64(7)) | np.uint64(kind)).view(np.int64))
    return marks


def _text_marks(texts: pa.Array) -> pa.Array:
    """The distinct marks of each text."""
    data, bounds = text_bytes(texts)
    words = Words.of(data, bounds, _NO_WORD)
    marks = _word_marks(words, words.hashes())
    rows = [np.unique(np.concatenate([each[first:last] for each in marks]))
            for first, last in zip(words.bounds[:-1], words.bounds[1:])]
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([np.empty(0, np.int64), *rows]))


def _logistic(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a light penalty, by Newton's method."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (label - chance) - 0.1 * weights
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def learn_grammar(documents: DataFrame, labels: DataFrame, learn: Column, size: int = TRAINING_DOCUMENTS) -> ToxicGrammar:
    """Learn insults from ``labels.toxic`` of at most ``size`` documents for which ``learn`` holds."""
    marks = F.arrow_udf(by_slices(_text_marks, pa.list_(pa.int64())), "array<long>")
    sample = labelled_sample(documents, labels, "toxic", learn, size)
    toxic, clean = F.count_if(F.expr("label = 1")).alias("toxic"), F.count_if(F.expr("label = 0")).alias("clean")
    n_toxic, n_clean = sample.agg(toxic, clean).head()
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    evidence = sum(F.coalesce(F.col(side) * F.ln(F.col(side) / ((F.col("toxic") + F.col("clean")) * part)), F.lit(0.0))
                   for side, part in (("toxic", share), ("clean", 1 - share)))
    found = (sample.select("label", F.explode(marks("text")).alias("mark")).groupBy("mark").agg(toxic, clean)
             .where((F.col("toxic") > (F.col("toxic") + F.col("clean")) * share) & (evidence >= EVIDENCE))
             .orderBy("mark").toArrow())
    ratio = np.log((found["toxic"].to_numpy() + 0.5) / (n_toxic + 1)) - np.log((found["clean"].to_numpy() + 0.5) / (n_clean + 1))
    grammar = ToxicGrammar(found["mark"].to_numpy(), ratio, np.zeros(3))

    def weigh(texts: pa.Array) -> pa.Array:
        weight, n_words = grammar.weights(texts)
        return pa.StructArray.from_arrays([pa.array(weight), pa.array(n_words)], names=["weight", "n_words"])

    kind = pa.struct([("weight", pa.float64()), ("n_words", pa.int64())])
    weighed = sample.select("label", F.arrow_udf(by_slices(weigh, kind), "struct<weight:double,n_words:long>")("text").alias("of")) \
        .select("label", "of.*").toArrow()
    scale = _logistic(_evidence(weighed["weight"].to_numpy(), weighed["n_words"].to_numpy()), weighed["label"].to_numpy())
    return ToxicGrammar(grammar.marks, grammar.mark_weights, scale)


def with_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Documents with ``score``, how likely their text is toxic, and ``predicted``, 1 from a score of 0.5.

    Insults are learned from labelled documents for which ``learn`` holds.  A
    text without words, or a null one, has the lowest score.  Repeated rows
    stay; columns named ``score`` and ``predicted`` are replaced.
    """
    score = F.arrow_udf(by_slices(learn_grammar(documents, labels, learn).scores, pa.float64()), "double")
    return (documents.withColumn("score", score(F.col("text")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
