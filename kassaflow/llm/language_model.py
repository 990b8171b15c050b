"""A log-bilinear neural language model, trained with noise-contrastive estimation and run in batches.

Tokens are words (runs of anything but ASCII white space, A-Z lower-cased) and one end for each text.

The network predicts a word from the ``CONTEXT`` tokens before it, in two steps. First comes a *symbol*: the most
frequent words are symbols of their own, all others share ``BUCKETS`` symbols by their last two bytes. Then comes
the word inside the bucket. Words with vectors of their own, whose number grows with the vocabulary
(``own_words``), compete there with one entry for the rest. Inside the rest a word has its add-one share of the
training counts, with one more share for everything unseen. Token probabilities therefore sum to one over any
vocabulary.

A token's *number* is that of its own vectors: first the most frequent words, then bucket by bucket the rest and
the bucket's own words.

1. Words are counted over all training texts (``count_words``); the counts stay a distributed table.
2. Every task trains a copy of the network on its own texts; Spark averages the copies, weighted by tokens.
   This is repeated on a second half of the corpus from the averaged network.
3. Every text is scored by matrix products over blocks of tokens. The ``KNOWN_WORDS`` most frequent words
   have their counts in a table sent to all tasks; the counts of rarer words are joined to the texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.arrow import slices
from kassaflow.llm.shingles import words_of
from kassaflow.operators.sequence import materialize

END = b""
CONTEXT = 4
WORDS = 320
BUCKETS = 96
SIZE = 32
KNOWN_WORDS = 200_000
NOISE = 48
INNER_NOISE = 8
BATCH = 2048
RUN = 16
CELL = 16
SCORE_BATCH = 512
SCORE_TOKENS = 1 << 16
RATE = 0.05
PASSES = 2
COUNTER_WORDS = 300_000


def bucket_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % BUCKETS


def own_words(types: int) -> int:
    """How many words of buckets have vectors of their own, among ``types`` distinct words.

    It grows with the root, as each task sends its whole network to be averaged.
    """
    return int(16 * types ** 0.5)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``texts``; the empty word stands for the ends of texts."""
    def count(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                counts.update(words_of(text))
                counts[END] += 1
            if len(counts) > COUNTER_WORDS:
                yield flush()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, in falling order: ``most`` at the most, and the end of a text.

    Words of about equal counts are taken or left together, so only the words taken reach the driver. A sorted
    limit would send it as many from every partition.
    """
    level = F.floor(F.log2("n") * 16)
    least, taken = None, 0
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        taken += r.words
        if taken > most:
            break
        least = r.level
    rows = counts.where((level >= F.lit(least)) | (F.octet_length("word") == 0)).collect()
    return sorted(((bytes(r.word), r.n) for r in rows), key=lambda pair: (-pair[1], pair[0]))


class Vocabulary:
    """Numbers and counts of the most frequent words, and the sizes of the buckets."""

    def __init__(self, counts: list[tuple[bytes, int]], buckets: np.ndarray, tokens: int, types: int) -> None:
        """``counts``: the most frequent words first; ``buckets``: tokens and types of every bucket over all counts."""
        frequent = [word for word, _ in counts[:WORDS - 1] if word != END]
        own = sorted((bucket_of(word), i, word) for i, (word, _) in enumerate(counts[WORDS - 1:][:own_words(types)]) if word != END)
        self.places = {word: i for i, (word, _) in enumerate(counts)}
        self.counts = np.array([n for _, n in counts] or [0], np.float64)
        self.members = np.bincount([b for b, _, _ in own], minlength=BUCKETS) + 1  # the rest is one of them
        self.rests = WORDS + np.cumsum(self.members) - self.members
        number = {END: 0} | {word: i + 1 for i, word in enumerate(frequent)}
        number |= {word: WORDS + b + i + 1 for i, (b, _, word) in enumerate(own)}
        self.numbers = np.array([number.get(w, self.rests[bucket_of(w)]) for w, _ in counts] or [0], np.int64)
        self.tokens, self.types = tokens, types
        self.unigram = np.zeros(WORDS + self.members.sum())
        rest = buckets.astype(np.float64)
        for word, n in counts:
            if word in number:
                self.unigram[number[word]] = n
                rest[bucket_of(word)] -= (n, 1)
        self.rest_shares = rest.sum(axis=1) + 1  # add-one denominators
        self.unigram[self.rests] = rest[:, 0]
        self.unigram += 0.5
        self.unigram /= self.unigram.sum()

    def read(self, texts: list[str | None]):
        """All tokens of ``texts``: place in ``counts`` or -1, number, and the texts' token counts; rare words by token."""
        words = [[*words_of(t), END] for t in texts]
        lengths = np.array([len(w) for w in words])
        flat = list(chain.from_iterable(words))
        places = np.fromiter(map(self.places.get, flat, repeat(-1)), np.int64, len(flat))
        numbers = self.numbers[places]
        rare = np.flatnonzero(places < 0)
        rare_words = [flat[i] for i in rare.tolist()]
        numbers[rare] = [0 if w == END else self.rests[bucket_of(w)] for w in rare_words]
        return places, numbers, lengths, rare, rare_words


class LogBilinear:
    """Context vectors, one matrix for each context place, and output vectors and biases of symbols and bucket members."""

    SYMBOLS = WORDS + BUCKETS

    def __init__(self, unigram: np.ndarray | None = None, flat: np.ndarray | None = None, seed: int = 5,
                 members: np.ndarray | None = None) -> None:
        """``members``: how many numbers each bucket has; one by default."""
        self.members = np.ones(BUCKETS, np.int64) if members is None else members
        self.firsts = np.cumsum(self.members) - self.members
        inner = int(self.members.sum())
        self.none = WORDS + inner  # stands before the start of a text
        self.symbol = np.r_[np.arange(WORDS), np.repeat(np.arange(WORDS, self.SYMBOLS), self.members)]
        shapes = [(self.none + 1, SIZE), (CONTEXT, SIZE, SIZE), (self.SYMBOLS, SIZE), (inner, SIZE), (self.SYMBOLS,), (inner,)]
        if flat is None:
            rng = np.random.default_rng(seed)
            symbols, shares = self.shares(unigram)
            flat = np.concatenate([rng.normal(0, 0.1, int(np.prod(x))) for x in shapes[:4]] + [np.log(symbols), np.log(shares)])
        ends = np.cumsum([int(np.prod(x)) for x in shapes])
        self.context, self.turns, self.output, self.inner, self.bias, self.inner_bias = (
            x.reshape(shape).astype(np.float32) for x, shape in zip(np.split(flat, ends[:-1]), shapes))
        self.squares = [np.full_like(x, 1e-6) for x in self.parameters()]
        self.seen = np.zeros(self.none + 1, np.int64)

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.turns, self.output, self.inner, self.bias, self.inner_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parameters()])

    def shares(self, unigram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The frequency of each symbol, and that of each bucket member inside its bucket."""
        symbols = np.bincount(self.symbol, unigram, self.SYMBOLS)
        return symbols, unigram[WORDS:] / symbols[self.symbol[WORDS:]]

    def histories(self, numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every token the ``CONTEXT`` numbers before it in its text, nearest first; one number stands for none."""
        place = np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.empty((CONTEXT, len(numbers)), np.int64)
        for back in range(CONTEXT):
            out[back] = np.where(place > back, np.roll(numbers, back + 1), self.none)
        return out

    def train(self, numbers: np.ndarray, lengths: np.ndarray, unigram: np.ndarray, rng) -> None:
        """One pass over the tokens: tell each symbol from noise shared by a batch, and each word from noise of its bucket.

        A batch holds runs of neighbouring tokens from all over the texts, so that a token's context vector is read and
        changed once for the run, not once for each token after it.
        """
        starts = np.cumsum(lengths) - lengths
        runs = -(-(len(numbers) + CONTEXT * len(lengths)) // RUN)
        line = np.full(CONTEXT + runs * RUN, self.none)  # all texts, each after CONTEXT places without a token
        line[np.arange(len(numbers)) + CONTEXT * np.repeat(np.arange(1, len(starts) + 1), lengths)] = numbers
        line = np.lib.stride_tricks.sliding_window_view(line, CONTEXT + RUN)[::RUN]
        order = rng.permutation(runs)
        noise, shares = self.shares(unigram)
        log_noise, log_shares = np.log(NOISE * noise).astype(np.float32), np.log(INNER_NOISE * shares).astype(np.float32)
        cumulative, inner_ends = np.cumsum(noise), np.cumsum(shares)  # the shares of a bucket sum to one
        for start in range(0, len(order), BATCH // RUN):
            run = line[order[start:start + BATCH // RUN]]
            own = run[:, CONTEXT:].ravel()
            tokens = np.flatnonzero(own != self.none)
            if not len(tokens):
                continue
            own = own.take(tokens)
            target = self.symbol.take(own)
            drawn = np.minimum(np.searchsorted(cumulative, rng.random(NOISE)), self.SYMBOLS - 1)
            context = self.context.take(run.ravel(), 0)
            turned = (context @ np.concatenate(self.turns, axis=1)).reshape(-1, CONTEXT + RUN, CONTEXT, SIZE)
            hidden = sum(turned[:, CONTEXT - back:-back, back - 1] for back in range(1, CONTEXT + 1)).reshape(-1, SIZE).take(tokens, 0)
            wanted, noisy = self.output.take(target, 0), self.output.take(drawn, 0)
            real = self._real(np.einsum("ns,ns->n", hidden, wanted) + (self.bias - log_noise).take(target))
            false = self._false(hidden @ noisy.T + (self.bias - log_noise).take(drawn))
            pull = real[:, None] * wanted + false @ noisy
            self._train_inside(own, target, hidden, pull, log_shares, inner_ends, rng)
            self._descend(2, 4, np.r_[target, drawn], np.concatenate([real[:, None] * hidden, false.T @ hidden]),
                          np.r_[real, false.sum(axis=0)], len(tokens))
            pulls = np.zeros((len(run) * RUN, SIZE), np.float32)
            pulls[tokens] = pull
            after = np.zeros_like(turned)  # for each place, the pulls of the tokens after it
            for back in range(1, CONTEXT + 1):
                after[:, CONTEXT - back:-back, back - 1] = pulls.reshape(-1, RUN, SIZE)
            after = after.reshape(len(context), -1)
            slope = (context.T @ after).reshape(SIZE, CONTEXT, SIZE).transpose(1, 0, 2) / np.float32(len(tokens))
            self._descend(0, None, run.ravel(), after @ self.turns.transpose(0, 2, 1).reshape(-1, SIZE), None, len(tokens))
            self.squares[1] += slope ** 2
            self.turns -= RATE * slope / np.sqrt(self.squares[1])

    def _train_inside(self, own: np.ndarray, target: np.ndarray, hidden: np.ndarray, pull: np.ndarray,
                      log_shares: np.ndarray, inner_ends: np.ndarray, rng) -> None:
        """Tell the batch's words from others of their buckets; adds to ``pull``.

        Up to ``CELL`` words of one bucket share their noise, so that they are compared with it by one matrix product.
        """
        inside = np.flatnonzero(target >= WORDS)
        inside = inside[self.members.take(target.take(inside) - WORDS) > 1]
        if not len(inside):
            return
        inside = inside[np.argsort(target.take(inside).astype(np.uint16), kind="stable")]
        bucket, mine, state = target.take(inside) - WORDS, own.take(inside) - WORDS, hidden.take(inside, 0)
        sizes = np.bincount(bucket, minlength=BUCKETS)
        cells = -(-sizes // CELL)
        slot = np.arange(len(inside)) + ((np.cumsum(cells) - cells) * CELL - (np.cumsum(sizes) - sizes)).take(bucket)
        of = np.repeat(np.arange(BUCKETS), cells)[:, None]
        others = np.searchsorted(inner_ends, of + rng.random((len(of), INNER_NOISE)))
        others = np.clip(others, self.firsts[of], (self.firsts + self.members - 1)[of])
        bias = self.inner_bias - log_shares
        states, filled = np.zeros((len(of) * CELL, SIZE), np.float32), np.zeros(len(of) * CELL, np.float32)
        states[slot], filled[slot] = state, 1
        states, vectors, wanted = states.reshape(-1, CELL, SIZE), self.inner.take(others, 0), self.inner.take(mine, 0)
        real = self._real(np.einsum("ns,ns->n", state, wanted) + bias.take(mine))
        false = self._false(states @ vectors.transpose(0, 2, 1) + bias.take(others)[:, None]) * filled.reshape(-1, CELL, 1)
        pull[inside] += real[:, None] * wanted + (false @ vectors).reshape(-1, SIZE).take(slot, 0)
        slopes = np.concatenate([real[:, None] * state, (false.transpose(0, 2, 1) @ states).reshape(-1, SIZE)])
        self._descend(3, 5, np.r_[mine, others.ravel()], slopes, np.r_[real, false.sum(axis=1).ravel()], len(own))

    @staticmethod
    def _real(scores: np.ndarray) -> np.ndarray:
        return np.tanh(scores / 2) / 2 - np.float32(0.5)

    @staticmethod
    def _false(scores: np.ndarray) -> np.ndarray:
        return np.tanh(scores / 2) / 2 + np.float32(0.5)

    def _descend(self, vectors: int, biases: int | None, at: np.ndarray, slopes: np.ndarray, bias_slopes, count: int) -> None:
        """One Adagrad step on the rows ``at`` of two parameters; slopes of the same row are summed."""
        # Places among the distinct rows, without a sort: of equal rows, the one that stays in ``seen`` stands for all.
        each = np.arange(len(at))
        self.seen[at] = each
        distinct = at[self.seen.take(at) == each]
        self.seen[distinct] = np.arange(len(distinct))
        place = self.seen.take(at)
        for which, slope in ((vectors, slopes), (biases, bias_slopes)):
            if which is not None:
                slope = self._sums(place, slope, len(distinct))
                slope /= np.float32(count)
                square = self.squares[which].take(distinct, 0)
                square += slope * slope
                self.squares[which][distinct] = square
                slope *= np.float32(RATE)
                slope /= np.sqrt(square, out=square)
                self.parameters()[which][distinct] -= slope

    @staticmethod
    def _sums(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """The sum of the ``values`` (numbers or rows) with each ``place`` below ``size``."""
        if values.ndim == 1:
            return np.bincount(place, values, size).astype(np.float32)
        pairs = values.view(np.complex64)  # adds two numbers at a time
        out = np.zeros((size, pairs.shape[1]), np.complex64)
        np.add.at(out.reshape(-1), (place[:, None] * pairs.shape[1] + np.arange(pairs.shape[1])).ravel(), pairs.ravel())
        return out.view(np.float32)

    def log_probabilities(self, numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of every number after its history, normalised over all numbers."""
        histories = self.histories(numbers, lengths)
        tables = [self.context @ turn for turn in self.turns]
        out = np.empty(len(numbers))
        output = np.ascontiguousarray(np.c_[self.output, self.bias].T)  # the bias as weight of a constant input
        inner = np.c_[self.inner, self.inner_bias].T
        for start in range(0, len(numbers), SCORE_TOKENS):
            own = numbers[start:start + SCORE_TOKENS]
            hidden = np.ones((len(own), SIZE + 1), np.float32)
            hidden[:, :SIZE] = sum(t[h[start:start + SCORE_TOKENS]] for t, h in zip(tables, histories))
            symbols = self.symbol[own]
            logs = self._log_softmax(hidden, output, symbols)
            order = np.argsort(symbols, kind="stable")
            ends = np.searchsorted(symbols[order], np.arange(WORDS, self.SYMBOLS + 1))
            for bucket in np.flatnonzero((np.diff(ends) > 0) & (self.members > 1)):
                rows, first = order[ends[bucket]:ends[bucket + 1]], self.firsts[bucket]
                logs[rows] += self._log_softmax(hidden[rows], inner[:, first:first + self.members[bucket]], own[rows] - WORDS - first)
            out[start:start + SCORE_TOKENS] = logs
        return out

    @staticmethod
    def _log_softmax(hidden: np.ndarray, output: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The log probability of column ``own`` in each row of ``hidden @ output``."""
        out, ones = np.empty(len(own)), np.ones(output.shape[1], np.float32)
        states, vectors = hidden[:, :SIZE], output[:SIZE]
        largest = np.abs(output[SIZE]).max() + np.sqrt(
            np.einsum("ns,ns->n", states, states).max() * np.einsum("sn,sn->n", vectors, vectors).max())
        for start in range(0, len(own), SCORE_BATCH):
            scores = hidden[start:start + SCORE_BATCH] @ output
            if not largest < 80:  # no score can lie further from zero; exp has room for 80
                np.clip(scores, -80, 80, out=scores)
            chosen = scores[np.arange(len(scores)), own[start:start + SCORE_BATCH]]
            out[start:start + SCORE_BATCH] = chosen - np.log(np.exp(scores, out=scores) @ ones)
        return out


def _train_round(texts: DataFrame, shared, flat: np.ndarray, part: int) -> np.ndarray:
    """The average, over all tasks, of networks trained from ``flat`` on the tasks' texts."""
    start = texts.sparkSession.sparkContext.broadcast(flat)

    def train(batches):
        vocabulary, tokens = shared.value, 0
        model, rng = LogBilinear(flat=start.value, members=vocabulary.members), np.random.default_rng(part)
        for slice_ in slices(batches, "text"):
            _, numbers, lengths, _, _ = vocabulary.read(slice_.column("text").to_pylist())
            model.train(numbers, lengths, vocabulary.unigram, rng)
            tokens += len(numbers)
        if tokens:  # cut in blocks, so that averaging is spread over tasks
            blocks = np.array_split(model.flat().astype(np.float64), 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([float(tokens)] * len(blocks)),
                 pa.array(blocks, pa.list_(pa.float64()))], names=["block", "tokens", "values"])

    averaged = (texts.select("text").mapInArrow(train, "block int, tokens double, values array<double>")
                .groupBy("block").agg(Summarizer.mean(array_to_vector("values"), F.col("tokens")).alias("mean"))
                .select("block", vector_to_array("mean").alias("mean")).collect())
    return np.concatenate([r["mean"] for r in sorted(averaged)]) if averaged else flat


class LanguageModel:
    """A trained network with its vocabulary and the table of all training counts."""

    def __init__(self, counts: DataFrame, vocabulary, network: np.ndarray) -> None:
        self.counts, self.vocabulary, self.network = counts, vocabulary, network


def train_language_model(texts: DataFrame) -> LanguageModel:
    """Count and learn from every row of ``texts`` (column ``text``; null counts as empty)."""
    counts = materialize(count_words(texts), "word_counts")
    bucket = F.crc32(F.substring("word", -2, 2)) % BUCKETS
    sizes = counts.groupBy(bucket.cast("int").alias("bucket")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect()
    buckets = np.zeros((BUCKETS, 2))
    for r in sizes:
        buckets[r.bucket] = r.n, r.types
    vocabulary = Vocabulary(most_frequent(counts, KNOWN_WORDS), buckets, int(buckets[:, 0].sum()), int(buckets[:, 1].sum()))
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    network = LogBilinear(vocabulary.unigram, members=vocabulary.members).flat()
    for part in range(PASSES):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(PASSES)) == part)
        network = _train_round(rows, shared, network, part)
    return LanguageModel(counts, shared, network)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``documents``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of add-one smoothed word
    frequencies, ``n_known`` the number of tokens seen in training. A null or empty text has one token, its end.
    Repeated rows give repeated results; other columns are ignored.
    """
    shared, network = model.vocabulary, documents.sparkSession.sparkContext.broadcast(model.network)
    tokens, types = shared.value.tokens, shared.value.types

    def score(batches):
        vocabulary = shared.value
        net = LogBilinear(flat=network.value, members=vocabulary.members)
        gain = np.log10(vocabulary.counts + 1)
        in_rest = np.zeros(len(vocabulary.unigram))
        in_rest[vocabulary.rests] = np.log10(vocabulary.rest_shares)
        inside = np.where(np.isin(vocabulary.numbers, vocabulary.rests), gain, 0)
        for part in slices(batches, "text", 1_000_000):
            places, numbers, lengths, rare, rare_words = vocabulary.read(part.column("text").to_pylist())
            known = places >= 0
            starts = np.cumsum(lengths) - lengths
            logs = net.log_probabilities(numbers, lengths) / np.log(10) - in_rest[numbers]
            logs += np.where(known, inside[places], 0)
            of = np.searchsorted(starts, rare, "right") - 1
            own = np.split(np.array(rare_words, object), np.searchsorted(of, np.arange(1, len(lengths))))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(np.where(known, gain[places], 0), starts)),
                 pa.array(np.add.reduceat(logs, starts)), pa.array([x.tolist() for x in own], pa.list_(pa.binary()))],
                names=["doc_id", "n_tokens", "known", "gain", "logs", "rare"])

    read = materialize(documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, gain double, logs double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    # What a rare word's count adds is the same for both scores.
    more = (read.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    added = F.coalesce("more", F.lit(0.0))
    return read.drop("rare").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("gain") + added - F.col("n_tokens") * F.lit(float(np.log10(tokens + types + 1)))).alias("base_score"),
        (F.col("logs") + added).alias("score"))
