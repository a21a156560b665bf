"""Toxic spans and document scores from a linear-chain conditional random field.

The tables say which documents are toxic, not which words. Words, and beginnings
of words, that stand in far more toxic than clean documents therefore label the
tokens: a token is toxic if it has such a feature and its document is toxic. The
field learns from these labels how far each feature can be trusted and how toxic
tokens follow each other. Forward and backward passes give each token's
probability; a document's score is calibrated from them.

Learning uses at most ``max_docs`` labelled documents, drawn by a hash of their
ids, half of them toxic. The field is fitted to every stretch of them; equal
stretches are fitted once, with their count as weight. Scoring reads every whole
text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import stored
from audiencelab.sources.tables import read_table

MAX_DOCS = 12_000
CHAIN = 32
BLOCK_CHAINS = 8_000
PREFIXES = range(3, 9)
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> set[str]:
    """A lower-case word and its beginnings."""
    return {word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)}


@dataclass
class Tagger:
    """Weights of the field, and the calibration of document scores."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray  # log potential of each pair of neighbouring labels
    scale: tuple[float, float] = (1.0, 0.0)
    _cache: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        step = np.exp(self.moves + [0.0, self.bias])
        steps = [np.eye(2)]
        while len(steps) < 3 or np.abs(steps[-1] - steps[-2]).max() > 1e-12 and len(steps) < 4096:
            after = steps[-1] @ step
            steps.append(after / after.sum())
        self.steps = steps  # steps[g]: g plain tokens in a row, scaled; the last stands for all longer runs

    def weight(self, word: str) -> float:
        """What a lower-case word adds to the bias; 0 for a plain word."""
        known = self._cache.get(word)
        if known is None:
            if len(self._cache) > 500_000:
                self._cache.clear()
            known = self._cache[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return known

    def marginals(self, places: list[int], weights: list[float], n_tokens: int) -> np.ndarray:
        """Probability that each token at ``places`` is toxic; all other tokens are plain."""
        last, m = len(self.steps) - 1, len(places)
        own = [np.array([1.0, np.exp(min(w, 50.0))]) for w in weights]
        ahead, behind = np.empty((m, 2)), np.empty((m, 2))
        state, at = np.array([1.0, np.exp(self.bias)]), 0  # no label comes before the first token
        for i, p in enumerate(places):
            state = state @ self.steps[min(p - at, last)] * own[i]
            ahead[i] = state = state / state.sum()
            at = p
        state, at = np.array([1.0, 1.0]), n_tokens - 1
        for i in range(m - 1, -1, -1):
            state = self.steps[min(at - places[i], last)] @ state
            behind[i] = state = state / state.sum()
            state, at = state * own[i], places[i]
        both = ahead * behind
        return both[:, 1] / both.sum(1)

    def tag(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """Evidence (expected toxic tokens) and offsets of the tokens that are toxic rather than not."""
        text = text or ""
        weight, known = self.weight, self._cache
        if not any(known[w] if w in known else weight(w) for w in set(_WORD.findall(text.lower()))):
            return 0.0, []
        tokens = [(m.start(), m.end(), weight(m[0].lower())) for m in _WORD.finditer(text)]
        places = [i for i, t in enumerate(tokens) if t[2]]
        if not places:
            return 0.0, []
        chance = self.marginals(places, [tokens[i][2] for i in places], len(tokens))
        return float(chance.sum()), [tokens[i][:2] for i, p in zip(places, chance) if p >= 0.5]

    def score(self, evidence: float) -> float:
        """A document's probability of being toxic, from its expected number of toxic tokens."""
        slope, shift = self.scale
        return float(1 / (1 + np.exp(-(slope * np.log(evidence + 1e-3) + shift))))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts[toxic].update({f for w in words for f in features(w)})
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in counts)], ["feature", "clean", "toxic"])


def marking_features(sample: DataFrame) -> list[str]:
    """Features that mark toxic documents, the surest first.

    A feature's share of toxic documents must be at least four times its share of
    clean ones. The likelihood ratio of the two shares must exceed what the best of
    that many candidates would reach by chance, and a twentieth of the surest
    feature's, which leaves out words that only lean to one side.
    """
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        return []
    counts = sample.mapInArrow(_count_features, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= 3)
    share = (F.col("clean") + F.col("toxic")) / F.lit(n[0] + n[1])

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * sum((part(F.col(c), share * k) + part(k - F.col(c), (1 - share) * k) for c, k in (("clean", n[0]), ("toxic", n[1]))), F.lit(0.0))
    more = (F.col("toxic") + 0.5) / (n[1] + 1) >= 4 * (F.col("clean") + 0.5) / (n[0] + 1)
    ranked = stored(counts.select("feature", ratio.alias("ratio"), more.alias("more")), "toxic-features")
    n_features, surest = ranked.agg(F.count(F.lit(1)), F.max(F.when(F.col("more"), F.col("ratio")))).first()
    least = max(2 * np.log(max(n_features, 1)) + 2, (surest or 0.0) / 20)
    return [r["feature"] for r in ranked.where(F.col("more") & (F.col("ratio") > float(least))).orderBy(F.desc("ratio"), "feature").collect()]


def _chains(batches: Iterator[pa.RecordBatch], marks: set[str]) -> Iterator[pa.RecordBatch]:
    """Stretches of ``CHAIN`` tokens: the features of each token that has some, and whether the document is toxic.

    ``n`` counts equal stretches; those without any feature are counted here.
    """
    for batch in batches:
        rows: list[dict] = []
        plain: Counter[tuple[int, int]] = Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            by_chain: dict[int, list] = defaultdict(list)
            n = 0
            for n, word in enumerate(_WORD.findall((text.as_py() or "").lower()), 1):
                if found := features(word) & marks:
                    by_chain[(n - 1) // CHAIN].append(((n - 1) % CHAIN, sorted(found)))
            for k in range(-(-n // CHAIN)):
                length = min(CHAIN, n - k * CHAIN)
                if k in by_chain:
                    rows.append({"toxic": toxic, "length": length, "at": [a for a, f in by_chain[k] for _ in f], "feature": [x for _, f in by_chain[k] for x in f], "n": 1})
                else:
                    plain[toxic, length] += 1
        rows += [{"toxic": toxic, "length": length, "at": [], "feature": [], "n": n} for (toxic, length), n in plain.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("length", pa.int32()), ("at", pa.list_(pa.int32())), ("feature", pa.list_(pa.string())), ("n", pa.int64())]))


class _Block:
    """Some labelled chains as arrays; each chain counts ``n`` times."""

    def __init__(self, chains: list, number: dict[str, int]):
        s = len(chains)
        self.cell = np.array([k * CHAIN + a for k, c in enumerate(chains) for a in c["at"]], np.int64)
        self.which = np.array([number[f] for c in chains for f in c["feature"]], np.int64)
        self.times = np.array([c["n"] for c in chains], float)
        self.live = np.arange(CHAIN) < np.array([c["length"] for c in chains])[:, None]
        label = np.zeros(s * CHAIN, np.int64)
        label[self.cell] = np.repeat([c["toxic"] for c in chains], [len(c["at"]) for c in chains])
        self.label = label = label.reshape(s, CHAIN)
        self.pairs = self.live[:, 1:] * self.times[:, None]
        self.seen_moves = np.array([[(self.pairs * ((label[:, :-1] == a) & (label[:, 1:] == b))).sum() for b in (0, 1)] for a in (0, 1)])

    def slope(self, weights: np.ndarray) -> np.ndarray:
        """Slope of the chains' log-likelihood."""
        s, n_marks, live, cell = len(self.times), len(weights) - 5, self.live, self.cell
        emit = (np.bincount(cell, weights[self.which], s * CHAIN).reshape(s, CHAIN) + weights[n_marks]) * live
        own = np.stack([np.ones_like(emit), np.exp(np.clip(emit, -30, 30))], 2)
        hop = np.exp(weights[-4:].reshape(2, 2))
        ahead, behind = np.ones((CHAIN, s, 2)), np.ones((CHAIN, s, 2))
        ahead[0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
        for t in range(1, CHAIN):
            a = (ahead[t - 1] @ hop) * own[:, t]
            ahead[t] = np.where(live[:, t, None], a / a.sum(1, keepdims=True), ahead[t - 1])
            back = CHAIN - 1 - t
            b = (behind[back + 1] * own[:, back + 1]) @ hop.T
            behind[back] = np.where(live[:, back + 1, None], b / b.sum(1, keepdims=True), 1.0)
        chance = (ahead * behind).transpose(1, 0, 2)
        chance = (chance / chance.sum(2, keepdims=True))[:, :, 1]
        joint = ahead[:-1, :, :, None] * hop * (behind[1:] * own.transpose(1, 0, 2)[1:])[:, :, None, :]
        joint = joint / joint.sum((2, 3), keepdims=True) * self.pairs.T[:, :, None, None]
        miss = (self.label - chance) * live * self.times[:, None]
        return np.concatenate([np.bincount(self.which, miss.ravel()[cell], n_marks), [miss.sum()], (self.seen_moves - joint.sum((0, 1))).ravel()])


def fit_chains(chains: list, marks: list[str], steps: int = 150, penalty: float = 1e-3) -> Tagger:
    """Fit the field to labelled chains, each counted ``n`` times, by gradient steps on the penalised likelihood.

    The penalty is one per chain with features, so that plain chains, however
    many, don't weaken what the others say about their features.
    """
    number, total = {f: i for i, f in enumerate(marks)}, sum(c["n"] for c in chains)
    penalty *= sum(c["n"] for c in chains if c["feature"]) / total
    blocks = [_Block(chains[at : at + BLOCK_CHAINS], number) for at in range(0, len(chains), BLOCK_CHAINS)]
    weights, first, second = np.zeros(len(marks) + 5), 0.0, 0.0
    weights[len(marks)] = -2.0
    for step in range(1, steps + 1):
        slope = sum(b.slope(weights) for b in blocks) / total - penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Tagger(dict(zip(marks, weights[: len(marks)].tolist())), float(weights[len(marks)]), weights[-4:].reshape(2, 2))


def _calibrate(evidence: np.ndarray, toxic: np.ndarray, base: float) -> tuple[float, float]:
    """Logistic regression of the label on the log of the evidence, classes weighted to their share in the labels."""
    x = np.stack([np.log(evidence + 1e-3), np.ones(len(evidence))], 1)
    weight = np.where(toxic == 1, base / max(toxic.mean(), 1e-9), (1 - base) / max(1 - toxic.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hess = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.05
        beta = beta + np.clip(np.linalg.solve(hess, x.T @ (weight * (toxic - p)) - 0.05 * beta), -3, 3)
    return float(max(beta[0], 0.05)), float(beta[1])


def fit_tagger(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> Tagger:
    """Learn a tagger from ``labels`` (``doc_id, toxic``) over ``docs`` (``doc_id, text``).

    Null labels are left out; an id labelled twice is toxic if any label says so.
    Without labels of both classes the tagger finds nothing and scores all alike.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    drawn = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2) for k in (0, 1)]
    base = labels.agg(F.avg("toxic")).first()[0] or 0.0
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic"), "toxicity-sample")
    marks = marking_features(sample)
    if not marks:
        return Tagger({}, -5.0, np.zeros((2, 2)), (1.0, 0.0))
    known = set(marks)
    chains = sample.mapInArrow(lambda b: _chains(b, known), "toxic int, length int, at array<int>, feature array<string>, n bigint")
    kinds = stored(chains.groupBy("toxic", "length", "at", "feature").agg(F.sum("n").alias("n")), "toxicity-chains")
    tagger = fit_chains(kinds.orderBy(F.xxhash64("toxic", "length", "at", "feature")).collect(), marks)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tagger.tag(t.as_py())[0] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("toxic")], ["evidence", "toxic"])

    seen = sample.mapInArrow(evidence, "evidence double, toxic int").collect()
    tagger.scale = _calibrate(np.array([r[0] for r in seen]), np.array([r[1] for r in seen]), base)
    tagger._cache.clear()
    return tagger


def tag_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``spans``, the offsets of toxic words.

    Only ``text`` is scored. Null, empty and wordless texts get the score of a
    text without any toxic word; repeated rows are scored alike. Columns with
    the new names are replaced.
    """
    new = ("score", "predicted", "spans")
    kept = [c for c in docs.columns if c not in new]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tagger.tag(t.as_py()) for t in batch.column("text")]
            scores = [tagger.score(e) for e, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array([[{"start": a, "end": b} for a, b in s] for _, s in found], spans)], [*kept, *new])

    out = docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return docs.select(*kept).mapInArrow(run, out.schema)


def is_held_out() -> Column:
    """One document in five is kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    tagger = fit_tagger(docs, read_table(spark, tables, "labels").where(~is_held_out()))
    tagged = tag_documents(docs, tagger)
    return tagged.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a tagger learned from ``labels`` finds toxic."""
    return tag_documents(docs, fit_tagger(docs, labels.where(~is_held_out()))).where("predicted = 0").select(*docs.columns)
