"""Toxicity by a weighted finite-state grammar over clauses.

Single words say little: an insult may be denied or quoted. Small transducers each follow one matter
through a clause: whether somebody is addressed, whether the statement is negated, whether it is
reported speech, whether a threat is under way. Composed into one machine, they weigh every insult or
threat by where it stands, and a text is scored by its matched clauses. The insults, as whole words or
word stems, and their weights are learned from labelled texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import materialize

FIT_TEXTS = 20_000  # labelled texts that the insults are learned from, at most
MIN_TOXIC = 3  # toxic texts that an entry must cover
MAX_CLEAN_SHARE = 0.05  # of the texts holding an entry that may be clean
STEMS = range(3, 9)  # letters of a word stem

TOKEN = regex.compile(r"\p{L}+(?:(?<=n)['’]t(?!\p{L}))?|[.!?;:\n]")  # words, contractions with "not", ends of clauses

# Closed word classes of the grammar.
CLASSES = {
    "target": "you your yours yourself u he him she her they them these those people tu toi du ihr usted ustedes ellos".split(),
    "object": "te vous dich euch ihn".split(),  # may stand before the verb that is done to them
    "intent": "will gonna going want must should let ll werde werden wollen will soll vais va veux allons voy vamos quiero".split(),
    "negation": "not no never cannot nobody nicht kein keine nie pas jamais aucun nunca ningún".split(),  # and words in n't
    "report": "said says say saying called calls wrote writes claimed quoted quote allegedly sagte schrieb dit écrit dijo escribió".split(),
    "threat": "kill hurt destroy beat stab shoot burn punch töten schlagen tuer frapper matar golpear".split(),
}
THREAT_ODDS = 2.0  # log odds of a text whose only match is a plain threat


class Transducer:
    """A machine with a factor on every step: ``steps[state, symbol] = (next state, factor)``.

    A step that isn't listed leads back to ``start`` from a ``fading`` state (its number less one at
    each word) or else stays, with factor 1.
    """

    def __init__(self, steps: dict, states: int, fading: bool = False):
        self.steps, self.states, self.fading = steps, states, fading

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.steps.get((state, symbol), (max(0, state - 1) if self.fading else state, 1.0))


SYMBOLS = ("other", "insult", *CLASSES)


def within(openers: tuple[str, ...], words: int, factors: dict[str, float]) -> Transducer:
    """Weighs symbols by ``factors`` if they come at most ``words`` words after one of the ``openers``."""
    steps = {(s, o): (words, factors.get(o, 1.0) if s else 1.0) for s in range(words + 1) for o in openers}
    steps |= {(s, symbol): (s - 1, f) for s in range(1, words + 1) for symbol, f in factors.items() if symbol not in openers}
    return Transducer(steps, words + 1, fading=True)


def threatening(words: int, factor: float) -> Transducer:
    """Finds threats: a violent verb at most ``words`` words before its target, or after an object.

    The later of the two words gets ``factor``. Verbs, targets and objects by themselves count nothing.
    States up to ``words`` await a target, those above a verb.
    """
    steps = {}
    for state in range(2 * words + 1):
        verb, aimed = 0 < state <= words, state > words
        later = 0 if state in (0, 1, words + 1) else state - 1
        steps |= {(state, symbol): (later, 1.0) for symbol in SYMBOLS}
        steps[state, "threat"] = (0, factor) if aimed else (words, 0.0)
        steps[state, "target"] = (0, factor) if verb else (later, 0.0)
        steps[state, "object"] = (0, factor) if verb else (2 * words, 0.0)
    return Transducer(steps, 2 * words + 1)


def compose(a: Transducer, b: Transducer) -> Transducer:
    """The machine that runs both and multiplies their factors."""
    steps = {}
    for i in range(a.states):
        for j in range(b.states):
            for symbol in SYMBOLS:
                (to_a, f), (to_b, g) = a.step(i, symbol), b.step(j, symbol)
                steps[i * b.states + j, symbol] = (to_a * b.states + to_b, f * g)
    return Transducer(steps, a.states * b.states)


def threat(factor: float) -> dict[str, float]:
    """The factor for every symbol that may complete a threat."""
    return dict.fromkeys(("threat", "target", "object"), factor)


GRAMMAR = reduce(
    compose,
    [
        within(("target", "object"), 4, {"insult": 1.25}),
        within(("negation",), 3, {"insult": 0.3, **threat(0.1)}),
        # Once speech is reported, the rest of the clause is.
        Transducer({(0, "report"): (1, 1.0), **{(1, symbol): (1, f) for symbol, f in {"insult": 0.5, **threat(0.3)}.items()}}, 2),
        # "They beat them" tells of something; "I will beat them" threatens.
        within(("intent",), 5, threat(2.0)),
        threatening(3, 0.5),
    ],
)


def stems(word: str) -> list[str]:
    """A word and its stems, the latter with a star."""
    return [word, *(word[:k] + "*" for k in STEMS if len(word) > k)]


class Scorer:
    """Scores texts with learned entries (word or stem: weight) and the grammar."""

    def __init__(self, entries: dict[str, float], prior: float):
        self.entries, self.prior = entries, prior
        self.classes = {w: c for c, words in CLASSES.items() for w in words}
        self.threat = max(0.0, THREAT_ODDS - prior)
        self.known: dict[str, float] = {}

    def insult(self, word: str) -> float:
        """The greatest weight of the entries that cover a word, 0 if none does."""
        if len(self.known) > 1_000_000:
            self.known = {}
        self.known[word] = found = max((self.entries.get(s, 0.0) for s in stems(word)), default=0.0)
        return found

    def symbol(self, word: str) -> str:
        """The word's class in the grammar, apart from insults."""
        return "negation" if word.endswith(("'t", "’t")) else self.classes.get(word, "other")

    def clauses(self, text: str) -> list[float]:
        """Scores of the matched clauses of a text."""
        known, found = self.known, []
        tokens = TOKEN.findall(text.lower())
        matched = {t for t in set(tokens) if (known[t] if t in known else self.insult(t)) or self.classes.get(t) == "threat"}
        if not matched:
            return found
        state, score = 0, 0.0
        for token in tokens:
            if token in ".!?;:\n":
                if score:
                    found.append(score)
                state, score = 0, 0.0
                continue
            weight = known.get(token, 0.0)
            symbol = "insult" if weight else self.symbol(token)
            state, factor = GRAMMAR.steps[state, symbol]
            score += factor * (weight or (self.threat if symbol in ("threat", "target", "object") else 0.0))
        return [*found, score] if score else found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic: the prior's log odds plus the scores of its clauses."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(self.clauses(text or ""))))))


def _text_entries(text: str) -> Column:
    words = F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != ""))

    def starts(k: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > k), lambda w: F.concat(F.substring(w, 1, k), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(starts, STEMS)))


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[dict[str, float], float]:
    """Entries with their weights, and the prior's log odds, from rows with a text and a 0/1 label.

    Entries that are rare in clean texts are chosen one by one, each covering the most toxic texts
    that no earlier one covers. Pass FIT_TEXTS rows at most: the chosen toxic texts' entries come to
    the driver.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(F.xxhash64(text).alias("t"), F.col(label).alias("y"), _text_entries(text).alias("e")).dropDuplicates(["t"])
    rows = materialize(rows)
    sizes = {y: n for y, n in rows.groupBy("y").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = math.log((toxic + 0.5) / (clean + 0.5)) if toxic + clean else 0.0
    single = rows.select("t", "y", F.explode("e").alias("e"))
    often = single.where("y = 1").groupBy("e").agg(F.count("t").alias("bad")).where(F.col("bad") >= max(MIN_TOXIC, toxic // 200))
    counts = often.join(single.where("y = 0"), "e", "left").groupBy("e", "bad").agg(F.count("t").alias("good"))
    able = materialize(counts.where(F.col("good") <= MAX_CLEAN_SHARE * (F.col("good") + F.col("bad"))))
    covers = defaultdict(set)
    for e, t in single.where("y = 1").join(able, "e").select("e", "t").toLocalIterator():
        covers[e].add(t)
    good, entries, left = {e: n for e, _, n in able.collect()}, {}, set().union(*covers.values()) if covers else set()
    while covers and left:
        best = max(covers, key=lambda e: (len(covers[e]), len(e), e))
        gained = covers.pop(best)
        if len(gained) < MIN_TOXIC:
            break
        entries[best] = math.log((len(gained) + 0.5) / (good[best] + 0.5)) - prior
        left -= gained
        for e in [e for e, s in covers.items() if not s.isdisjoint(gained)]:
            covers[e] = covers[e] - gained
    return entries, prior


def score_texts(docs: DataFrame, entries: dict[str, float], prior: float, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) and ``score``, the probability that the whole text is toxic.

    Null and empty texts get the prior.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(entries, prior)
        for batch in batches:
            scores = np.array([scorer.score(t.as_py()) for t in batch.column(0)], np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], [*keep, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(run, ", ".join([*fields, "score double"]))


def fitting_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic", limit: int = FIT_TEXTS) -> DataFrame:
    """At most ``limit`` labelled texts, chosen by a hash of their id, the same at any order of the rows."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(doc_id, label).distinct().orderBy(F.xxhash64(F.col(doc_id)), label).limit(limit)
    return docs.join(F.broadcast(chosen), doc_id)
