"""Scores texts for toxicity with a weighted grammar of patterns.

Words are tagged as insult, threat, target, negation or report (as in "he called"). Finite-state transducers then
rewrite the tags of each clause one after the other, composed into one machine: an insult after a negation
is denied, after a report it is quoted, after a target it is aimed at someone. A text's score comes from the
strongest match of each kind, not from single words.

Insults are known words, and words and beginnings of words that labelled toxic texts hold more often than others
of their language. A learned sign weighs as much as it tells the two apart. A beginning that clean texts hold now
and then as well weighs by how many words of the text start with it, measured by the text's length. How much each
kind of match counts is fitted to the labels, starting from the weights below.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import WORD_BYTES, text_function, utf8
from spendlens.session import checkpoint_root

WORDS = {
    "insult": "idiot idiots moron morons stupid pathetic worthless disgusting scum trash loser clown dumbass imbecile",
    "threat": "kill murder hurt destroy stab strangle",
    "target": "you your youre he she they du ihr tu vous toi eres ustedes",
    "negation": "not never no isnt arent nicht kein pas jamais nunca",
    "report": "said says wrote called quoted claims sagte dit dijo",
}
# What a match of each kind is worth at first, and the score of a text without any.
KINDS = {"insult": 1.0, "aimed": 1.2, "threatened": 1.0, "denied": 0.3, "quoted": 0.5}
START_SCORE = -3.5
# A negation reaches this many words ahead.
REACH = 3
KNOWN_WEIGHT = 5.0
MOST_WEIGHT = 6.0
# Labelled texts to learn from at most; they are chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# Beginnings of words, in bytes, that can be learned as well; learned signs need this much evidence (a G-test).
STEMS = tuple(range(4, 13))
LEAST_EVIDENCE = 40.0
MOST_SIGNS = 20_000
# Languages (or other groups of texts) in which signs are judged apart; the others share one. Rates of a small group
# are held down as if it had this many more texts.
GROUPS = 8
MORE_TEXTS = 100
# Signs in a clause end at this punctuation.
CLAUSE_BYTES = bytes(10 if chr(b) in ".,;:!?\n|" else w for b, w in enumerate(WORD_BYTES))


class Transducer:
    """Rewrites tags: ``arcs`` maps (state, tag) to (next state, new tag). Without an arc, a tag stays, and the
    state goes to ``otherwise`` of it or stays as well."""

    def __init__(self, arcs: dict, otherwise: dict | None = None, start=0):
        self.arcs, self.otherwise, self.start = arcs, otherwise or {}, start

    def step(self, state, tag: str):
        return self.arcs.get((state, tag), (self.otherwise.get(state, state), tag))

    def then(self, second: Transducer) -> Transducer:
        """The composition: what this machine gives out is what ``second`` reads."""
        return Composed(self, second)

    def run(self, tags: list[str]) -> Iterator[str]:
        state = self.start
        for tag in tags:
            state, out = self.step(state, tag)
            yield out


class Composed(Transducer):
    def __init__(self, first: Transducer, second: Transducer):
        super().__init__({}, start=(first.start, second.start))
        self.parts = first, second

    def step(self, state, tag: str):
        if (state, tag) not in self.arcs:  # arcs are worked out when they are first used
            first, between = self.parts[0].step(state[0], tag)
            second, out = self.parts[1].step(state[1], between)
            self.arcs[state, tag] = (first, second), out
        return self.arcs[state, tag]


def grammar() -> Transducer:
    """All clause patterns as one machine."""
    negation = Transducer(
        {(s, "negation"): (REACH, "word") for s in range(REACH + 1)} | {(s, t): (s - 1, "denied") for s in range(1, REACH + 1) for t in ("insult", "threat")},
        {s: s - 1 for s in range(1, REACH + 1)})
    report = Transducer({(0, "report"): (1, "word"), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")})
    target = Transducer({(0, "target"): (1, "word"), (1, "insult"): (1, "aimed"), (1, "threat"): (1, "threatened")})
    threat = Transducer({(0, "threat"): (0, "threatened")})
    return negation.then(report).then(target).then(threat)


class Matcher:
    """Finds the strongest match of each kind; ``signs`` are learned words and beginnings with their weights.

    ``costs`` has what a beginning loses for each distinct word of the text: so many words would start with it if
    the text were toxic."""

    def __init__(self, signs: dict[bytes, float], costs: dict[bytes, float] | None = None):
        self.tags = {word.encode(): tag for tag, known in WORDS.items() for word in known.split()}
        self.words = {s[1:]: w for s, w in signs.items() if s[:1] == b"="}
        self.words |= {w: max(KNOWN_WEIGHT, self.words.get(w, 0.0)) for w, t in self.tags.items() if t in ("insult", "threat")}
        self.stems = {s[1:]: (w, (costs or {}).get(s, 0.0)) for s, w in signs.items() if s[:1] == b"^"}
        self.lengths = sorted({len(s) for s in self.stems})
        self.roots = {s[: self.lengths[0]] for s in self.stems}
        self.machine = grammar()

    def signs_in(self, words: set[bytes]) -> dict[bytes, float]:
        """The words that carry weight."""
        found = {w: self.words[w] for w in words & self.words.keys()}
        if self.stems:
            shortest = self.lengths[0]
            likely = [w for w in words if w[:shortest] in self.roots]
            stems = {w: [w[:n] for n in self.lengths if n <= len(w) and w[:n] in self.stems] for w in likely}
            times = Counter(s for own in stems.values() for s in own)
            weights = {s: min(MOST_WEIGHT, n * self.stems[s][0] - len(words) * self.stems[s][1]) for s, n in times.items()}
            for word, own in stems.items():
                weight = max([found.get(word, 0.0), *(weights[s] for s in own)])
                if weight > 0:
                    found[word] = weight
        return found

    def match(self, text: bytes) -> list[float]:
        """For each of ``KINDS``, the weight of the strongest match."""
        best = dict.fromkeys(KINDS, 0.0)
        text = text.translate(CLAUSE_BYTES)
        found = self.signs_in(set(text.split()))
        for clause in text.split(b"\n") if found else ():
            words = clause.split()
            if not found.keys().isdisjoint(words):
                tags = [self.tags.get(w, "insult" if w in found else "word") for w in words]
                for word, kind in zip(words, self.machine.run(tags)):
                    if kind in best:
                        best[kind] = max(best[kind], found.get(word, 0.0))
        return list(best.values())


def count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each group, toxic or not, each word ("=") and beginning of words ("^") occurs, and in how
    many of their distinct words. The empty sign stands for all texts and words."""
    texts: dict[tuple[int, int], Counter] = {}
    inside: dict[tuple[int, int], Counter] = {}
    for batch in batches:
        for text, *kind in zip(utf8(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:])):
            words = set(text.translate(WORD_BYTES).split())
            own = Counter(b"=" + w for w in words)
            for n in STEMS:
                own.update(b"^" + w[:n] for w in words if len(w) >= n)
            own[b""] = len(words)
            texts.setdefault(tuple(kind), Counter()).update(own.keys())
            inside.setdefault(tuple(kind), Counter()).update(own)
    for (toxic, part), own in texts.items():
        words = inside[toxic, part]
        columns = [pa.array(own.keys(), pa.binary()), pa.array([toxic] * len(own), pa.int32()), pa.array([part] * len(own), pa.int32()),
                   pa.array(own.values(), pa.int64()), pa.array([words[s] for s in own], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["sign", "toxic", "part", "texts", "words"])


def learn_signs(texts: DataFrame) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """The weights and costs of the signs that tell toxic texts (columns text, toxic, part) from others.

    A sign must stand out among the texts of one group. Its weight compares how often it occurs in that group's
    toxic texts with how often it does in the clean texts of the group that has it most, so that a word which is
    ordinary in another language isn't held against that language's texts.
    """
    of = lambda column, toxic: F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0))
    counts = texts.mapInArrow(count_signs, "sign binary, toxic int, part int, texts long, words long").groupBy("sign", "part").agg(
        of("texts", 1).alias("a"), of("texts", 0).alias("b"), of("words", 1).alias("a_words"), of("words", 0).alias("b_words")).checkpoint()
    all_ = counts.where("sign = X''").select("part", *(F.col(c).alias(f"all_{c}") for c in ("a", "b", "a_words", "b_words")))
    part = lambda n, of: F.when(n > 0, n * F.log(n * (F.col("all_a") + F.col("all_b")) / ((F.col("a") + F.col("b")) * of))).otherwise(0.0)
    more = MORE_TEXTS * (F.col("all_a_words") + F.col("all_b_words")) / (F.col("all_a") + F.col("all_b"))
    rate = lambda c: (F.col(c) + 0.5) / (F.col(f"all_{c}") + more)
    judged = counts.where("sign <> X''").join(F.broadcast(all_), "part").select(
        "sign", F.when(F.col("a") * F.col("all_b") > F.col("b") * F.col("all_a"), 2 * (part(F.col("a"), F.col("all_a")) + part(F.col("b"), F.col("all_b")))).otherwise(0.0).alias("evidence"),
        (F.col("a_words") / F.greatest("all_a_words", F.lit(1))).alias("toxic"), rate("b_words").alias("clean"))
    found = judged.groupBy("sign").agg(F.max("evidence").alias("evidence"), F.max_by("toxic", "evidence").alias("toxic"), F.max("clean").alias("clean"))
    rows = found.where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("toxic") > F.col("clean"))).orderBy(F.desc("evidence"), "sign").limit(MOST_SIGNS).collect()
    weights = {bytes(r.sign): float(np.log(r.toxic / r.clean)) for r in rows}
    return {s: min(w, MOST_WEIGHT) for s, w in weights.items()}, {bytes(r.sign): r.toxic - r.clean for r in rows if r.sign[:1] == b"^"}


def fit(matches: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, held near their first values where labels are few."""
    first = np.array([START_SCORE, *KINDS.values()])
    inputs, weights = np.hstack([np.ones((len(matches), 1)), matches]), first.copy()
    loss = lambda w: np.logaddexp(0, inputs @ w).sum() - toxic @ (inputs @ w) + 2 * ((w - first) ** 2).sum()
    for _ in range(30):  # Newton's method; a step that makes the loss larger is halved
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - 4 * (weights - first)
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 4 * np.eye(len(first)), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights + step
    return weights


class Model:
    """Learned signs with their costs, and fitted weights."""

    def __init__(self, signs: dict[bytes, float], weights: np.ndarray, costs: dict[bytes, float] | None = None):
        self.signs, self.weights, self.costs = signs, weights, costs or {}


def train(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", group: str = "lang") -> Model:
    """Learns from the texts that ``labels`` marks with 0 or 1, up to ``TRAINING_DOCUMENTS`` of them.

    Missing labels and ids are left out; an id labelled both ways counts as toxic. Without labels, only the known
    words and first weights remain. Signs are judged within each ``group``, if the documents have such a column.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    marked = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    marked = marked.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    name = F.coalesce(F.col(group).cast("string"), F.lit("")) if group in documents.columns else F.lit("")
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), name.alias("name")).join(F.broadcast(marked), "id").select("text", "toxic", "name").checkpoint()
    names = [r.name for r in texts.groupBy("name").count().orderBy(F.desc("count"), "name").limit(GROUPS).collect()]
    part = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("name")), F.lit(0)) if names else F.lit(0)
    signs, costs = learn_signs(texts.select("text", "toxic", part.cast("int").alias("part")))

    rows = score_toxicity(texts, Model(signs, np.array([START_SCORE, *KINDS.values()]), costs)).select("toxic", "toxicity.kinds").collect()
    return Model(signs, fit(np.array([r.kinds for r in rows]).reshape(len(rows), len(KINDS)), np.array([r.toxic for r in rows], float)), costs)


def score_toxicity(documents: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Adds the struct ``into``: ``score`` from 0 to 1 (higher: likelier toxic) and ``kinds``, the strongest match
    of each of ``KINDS``. A missing or empty text has the score of a text without matches. All rows and columns
    stay; a column already named ``into`` is replaced."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        matcher, weights = Matcher(sent.value.signs, sent.value.costs), sent.value.weights

        def work(texts: pa.Array):
            kinds = np.array([matcher.match(t) for t in utf8(texts)]).reshape(len(texts), len(KINDS))
            return 1 / (1 + np.exp(-np.clip(weights[0] + kinds @ weights[1:], -30, 30))), list(kinds)

        return work

    return documents.withColumn(into, text_function(prepare, "score double, kinds array<double>")(text))
