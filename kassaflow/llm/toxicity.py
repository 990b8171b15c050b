"""Toxicity scores from subword embeddings and a linear softmax, trained jointly in numpy.

A word's vector is the mean of the vectors of its character n-grams, so an unseen misspelling shares most of
its vector with the word it distorts. A passage of ``PASSAGE_WORDS`` consecutive words averages its words'
vectors and goes through a linear softmax with two outputs. A document is as toxic as its most toxic passage;
the labels of whole documents train the passage that stands for each. A few words so weigh the same in a long
text as in a short one.

The model is fitted on at most ``MOST_EXAMPLES`` labelled documents of either label, chosen by a hash of their
id. Its bias is then moved from the odds of the labels in that sample to their odds among all labelled documents,
so scores keep their meaning at every size of the input. Every document is then scored in full.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.arrow import slices
from kassaflow.llm.decontamination import words_of
from kassaflow.operators.sequence import materialize

MOST_EXAMPLES = 2500
PASSAGE_WORDS = 32
GRAM_CHARS = (3, 4, 5, 6)
SLOTS = 1 << 17
SIZE = 8
LEAST_TEXTS = 5
EPOCHS = 12
WARM_UP = 4  # epochs in which whole documents stand for themselves
BATCH = 32
RATE = 0.5
SCORE_EVERY = 20  # steps between fresh scores for the choice of passages
MEMO_WORDS = 500_000


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every character n-gram of every word, with the word's ends marked, and for each whole word:
    the number of the word and the slot of the gram's vector."""
    marked = [f"<{w.decode()}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(m) for m in marked])
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, slots = [np.arange(len(words))], [np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % SLOTS]
    for n in GRAM_CHARS:
        count = len(letters) - n + 1
        inside = np.flatnonzero(owner[:count] == owner[n - 1:])
        mixed = np.full(len(inside), n, np.uint64)
        for place in range(n):
            mixed = (mixed ^ letters[inside + place]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        owners.append(owner[inside])
        slots.append((mixed % np.uint64(SLOTS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(slots)


class ToxicityModel:
    """Passage classifier; ``score`` gives the chance that a text's label is 1."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.1, (SLOTS, SIZE)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, (SIZE, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 3) -> ToxicityModel:
        vocabulary: dict[bytes, int] = {}
        docs = [[vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)] for t in texts]
        labels = [y for y, d in zip(labels, docs) if d]
        docs = [np.array(d) for d in docs if d]
        if not docs:
            return self
        owner, flat = grams(list(vocabulary))
        flat, sizes = flat[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner)
        ends = np.cumsum(sizes)
        seen_in = np.zeros(SLOTS, np.int32)
        for words in docs:
            words = np.unique(words)
            seen_in[np.unique(self._slots(words, flat, ends, sizes))] += 1
        shared = seen_in >= LEAST_TEXTS  # a gram of few texts could only learn those texts by heart
        self.embeddings[~shared] = 0
        squares = [np.full_like(x, 1e-6) for x in (self.embeddings, self.weights, self.bias)]
        rng = np.random.default_rng(seed)
        for epoch in range(epochs):
            order = rng.permutation(len(docs))
            for step, start in enumerate(range(0, len(order), BATCH)):
                chosen = order[start:start + BATCH]
                if epoch < WARM_UP:
                    passages = [docs[i] for i in chosen]
                else:
                    if step % SCORE_EVERY == 0:
                        scores = self._word_scores(flat, ends - sizes, sizes)
                    passages = [self._passage(docs[i], scores) for i in chosen]
                self._step(passages, np.array([labels[i] for i in chosen]), flat, ends, sizes, squares, shared)
        return self

    @staticmethod
    def _slots(words: np.ndarray, flat: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The slots of all n-grams of ``words``, word by word."""
        counts = sizes[words]
        return flat[np.repeat(ends[words] - np.cumsum(counts), counts) + np.arange(counts.sum())]

    def _word_scores(self, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each word adds to the margin of label 1 over label 0."""
        slot_scores = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return np.add.reduceat(slot_scores[flat], starts) / sizes

    @staticmethod
    def _passage(words: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The document's most toxic passage by the model so far."""
        starts = np.arange(0, len(words), PASSAGE_WORDS)
        lengths = np.diff(np.r_[starts, len(words)])
        first = starts[np.argmax(np.add.reduceat(scores[words], starts) / lengths)]
        return words[first:first + PASSAGE_WORDS]

    def _step(self, passages, labels, flat, ends, sizes, squares, shared) -> None:
        """One Adagrad step on the softmax loss of a batch of passages."""
        words = np.concatenate(passages)
        lengths = np.array([len(p) for p in passages])
        counts = sizes[words]
        slots = self._slots(words, flat, ends, sizes)
        share = np.repeat(1 / (np.repeat(lengths, lengths) * counts), counts).astype(np.float32)
        of = np.repeat(np.repeat(np.arange(len(passages)), lengths), counts)
        starts = np.searchsorted(of, np.arange(len(passages)))
        means = np.add.reduceat(self.embeddings[slots] * share[:, None], starts)
        logits = means @ self.weights + self.bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        used = shared[slots]
        slots, pull = slots[used], ((error @ self.weights.T)[of] * share[:, None])[used]
        touched, place = np.unique(slots, return_inverse=True)
        slope = np.stack([np.bincount(place, pull[:, d], len(touched)) for d in range(SIZE)], axis=1)
        for values, square, at, g in ((self.embeddings, squares[0], touched, slope),
                                      (self.weights, squares[1], slice(None), means.T @ error),
                                      (self.bias, squares[2], slice(None), error.sum(axis=0))):
            square[at] += g ** 2
            values[at] -= RATE * g / np.sqrt(square[at])

    def scorer(self):
        """A function from texts to their scores; it remembers the words it has seen."""
        slot_scores = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        bias = float(self.bias[1] - self.bias[0])
        memo: dict[bytes, float] = {}

        def score(texts: list[str | None]) -> np.ndarray:
            docs = [words_of(t) for t in texts]
            if len(memo) > MEMO_WORDS:
                memo.clear()
            new = list(set().union(*docs).difference(memo))
            if new:
                owner, slots = grams(new)
                memo.update(zip(new, (np.bincount(owner, slot_scores[slots]) / np.bincount(owner)).tolist()))
            margins = np.zeros(len(docs))
            for i, words in enumerate(docs):
                if words:
                    values = np.fromiter(map(memo.__getitem__, words), np.float64, len(words))
                    starts = np.arange(0, len(words), PASSAGE_WORDS)
                    margins[i] = (np.add.reduceat(values, starts) / np.diff(np.r_[starts, len(words)])).max()
            return 1 / (1 + np.exp(-np.clip(margins + bias, -500, 500)))

        return score


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) names, at most ``most`` with each label.

    Labels other than 0 and 1 are ignored; a document labelled twice counts as toxic if any label says so. Of
    several texts under one ``doc_id`` the smallest is learned.
    """
    known = materialize(labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                        .join(documents.select("doc_id").distinct(), "doc_id"), "known_labels")
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(most).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(most))
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: r.doc_id)
    model = ToxicityModel().fit([r.text for r in rows], [r.toxic for r in rows])
    labelled = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    fitted = Counter(r.toxic for r in rows)
    if len(fitted) == 2:
        model.bias[1] += math.log(labelled[1] / labelled[0]) - math.log(fitted[1] / fitted[0])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1 for every row; null and empty texts get the model's prior.

    The column replaces one of the same name. Only ``text`` is read.
    """
    documents = documents.drop("toxicity")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.limit(0).withColumn("toxicity", F.lit(0.0)).schema

    def add(batches):
        score = shared.value.scorer()
        for part in slices(batches, "text"):
            scores = score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "toxicity"])

    return documents.mapInArrow(add, schema)
