"""A convolutional classifier for toxic text.

Words are hashed to embeddings; filters over one, two and three words slide along the text,
and each filter's largest response anywhere in it feeds a logistic output. The network is
trained in numpy. A filter's response is a sum of one table entry per word, so scoring whole
texts takes look-ups only.

The threshold is calibrated by language, which is guessed from the text's function words, and
scores are shifted so that every language's threshold lies at ``THRESHOLD``.

Defined results: a null text counts as empty; empty texts score like a text without known
words; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from eventide.llm.batches import append_columns, table, texts
from eventide.session import ship_python_code

BUCKETS = 1 << 20
WIDTHS = (1, 2, 3)
THRESHOLD = 0.3
#: Lower-cases A-Z and turns ASCII punctuation into blanks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 33 <= c <= 126 and not chr(c).isalnum() else c for c in range(256))
#: Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is that with for was are this from",
    "de": "der die und das ist nicht ein mit von den zu im",
    "fr": "le les et des est une pour dans qui sur du au",
    "es": "el los que y del las por con una para su se",
}


def word_ids(text: bytes | None) -> np.ndarray:
    words = (text or b"").translate(PLAIN).split()
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(BUCKETS)).astype(np.int64)


LANGUAGE_IDS = [word_ids(words.encode()) for words in FUNCTION_WORDS.values()]


def guess_languages(documents: list[np.ndarray], least: float = 0.02) -> np.ndarray:
    """The index of the language whose function words the text has most of.

    Texts in which they are less than ``least`` of all words belong to no language of the list, and get the index after the last.
    """
    kind = np.full(BUCKETS, len(LANGUAGE_IDS), np.int8)
    for language, ids in enumerate(LANGUAGE_IDS):
        kind[ids] = language

    def guess(words: np.ndarray) -> int:
        found = np.bincount(kind[words], minlength=len(LANGUAGE_IDS) + 1)[:-1]
        return int(found.argmax()) if found.max() > least * len(words) else len(LANGUAGE_IDS)

    return np.array([guess(d) for d in documents], np.int64)


class ConvolutionalClassifier:
    """Words get embeddings if they are spread over the two labels more unevenly than chance explains:
    by over ``limit`` standard deviations."""

    def __init__(self, dimensions: int = 8, filters: int = 8, limit: float = 4.0, seed: int = 5):
        self.dimensions, self.filters, self.limit, self.seed = dimensions, filters, limit, seed
        self.rows = np.zeros(BUCKETS, np.int32)  # a word's row in the embedding; 0 for unknown words
        self.cutoffs = np.full(len(LANGUAGE_IDS) + 1, np.inf)
        self.table = None

    def _laid(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all words in a line, with unknown ones between texts, and where texts start.

        Words that share no window with a known one are left out: filters are silent there.
        """
        reach = max(WIDTHS) - 1
        gap = np.full(reach + 1, -1)
        line = np.concatenate([x for d in documents for x in (self.rows[d], gap)])
        near = line != 0
        for step in range(1, reach + 1):
            near[step:] |= line[:-step] > 0
            near[:-step] |= line[step:] > 0
        stops = np.cumsum([len(d) + len(gap) for d in documents])
        starts = np.append(0, np.cumsum(near)[stops[:-1] - 1])
        return np.maximum(line[near], 0), starts

    def _responses(self, line: np.ndarray) -> np.ndarray:
        """Every filter's response at every word; ``table`` holds a block for each width and place."""
        f, block, out = self.filters, 0, []
        for width in WIDTHS:
            total = self.table[line, block * f:(block + 1) * f].copy()
            for place in range(1, width):
                at = block + place
                total[:-place] += self.table[line[place:], at * f:(at + 1) * f]
            block += width
            out.append(total)
        return np.concatenate(out, axis=1)

    def _tabulate(self) -> None:
        self.table = np.concatenate([self.embedding @ w for w in self.weights], axis=1)

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, rounds: int = 25, rate: float = 0.05) -> None:
        if len(set(labels.tolist())) < 2:
            return
        rng = np.random.default_rng(self.seed)
        seen = [np.bincount(np.concatenate([np.unique(d) for d, l in zip(documents, labels) if l == k] + [[]]).astype(np.int64),
                            minlength=BUCKETS) for k in (0, 1)]
        often, share = seen[0] + seen[1], labels.mean()
        surprise = np.abs(seen[1] - often * share) / np.sqrt(often * share * (1 - share) + 0.5)
        known = np.flatnonzero((often > 2) & (surprise > self.limit))
        self.rows[known] = np.arange(1, len(known) + 1)
        # The first dimension starts as the word's log odds, so training begins near a word list.
        self.embedding = rng.normal(0, 0.05, (len(known) + 1, self.dimensions)).astype(np.float32)
        odds = np.log((seen[1][known] + 0.5) / (labels.sum() + 1)) - np.log((seen[0][known] + 0.5) / ((1 - labels).sum() + 1))
        self.embedding[1:, 0] = np.clip(odds, -3, 3)
        self.embedding[0] = 0
        self.weights = [rng.normal(0, 0.1, (self.dimensions, self.filters)).astype(np.float32) for _ in range(sum(WIDTHS))]
        for w in self.weights:
            w[0] += 0.3
        n_features = len(WIDTHS) * self.filters
        self.output, self.bias = np.full(n_features, 2 / n_features, np.float32), -2.0
        blocks = [sum(WIDTHS[:i]) for i in range(len(WIDTHS))]
        moments = [np.zeros_like(x) for x in (*self.weights, self.output)]
        for _ in range(rounds):
            for batch in np.array_split(rng.permutation(len(documents)), max(1, len(documents) // 128)):
                self._tabulate()
                line, starts = self._laid([documents[i] for i in batch])
                responses = self._responses(line)
                top = np.maximum.reduceat(responses, starts, axis=0)
                pooled = np.maximum(top, 0)
                chance = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30)))
                error = ((chance - labels[batch]) / len(batch)).astype(np.float32)
                back = error[:, None] * self.output * (top > 0)
                stops = np.append(starts[1:], len(line))
                peak = np.array([a + responses[a:b].argmax(0) for a, b in zip(starts, stops)])
                steps = [np.zeros_like(w) for w in self.weights]
                moved = np.zeros_like(self.embedding)
                for i, width in enumerate(WIDTHS):
                    own = slice(i * self.filters, (i + 1) * self.filters)
                    for place in range(width):
                        rows = line[np.minimum(peak[:, own] + place, len(line) - 1)]
                        w = self.weights[blocks[i] + place]
                        steps[blocks[i] + place] += np.einsum("nfd,nf->df", self.embedding[rows], back[:, own])
                        np.add.at(moved, rows.ravel(), (back[:, own, None] * w.T).reshape(-1, self.dimensions))
                steps.append(pooled.T @ error)
                for value, step, moment in zip((*self.weights, self.output), steps, moments):
                    moment += step ** 2
                    value -= rate * step / (np.sqrt(moment) + 1e-6)
                self.bias -= rate * float(error.sum()) * 10
                moved[0] = 0  # unknown words stay neutral
                self.embedding -= rate * 10 * moved
        self._tabulate()

    def logits(self, documents: list[np.ndarray]) -> np.ndarray:
        line, starts = self._laid(documents)
        return np.maximum(np.maximum.reduceat(self._responses(line), starts, axis=0), 0) @ self.output + self.bias

    def calibrate(self, documents: list[np.ndarray], labels: np.ndarray, least: int = 20) -> None:
        """Each language's cut-off: the middle of the gap at which most labels come out right."""
        if self.table is None:
            return
        logits, languages = self.logits(documents), guess_languages(documents)

        def best(chosen: np.ndarray) -> float:
            order = np.argsort(logits[chosen])
            x, y = logits[chosen][order], labels[chosen][order]
            wrong = np.append(0, np.cumsum(y)) + np.append(np.cumsum((1 - y)[::-1])[::-1], 0)
            at = np.flatnonzero(wrong == wrong.min())[0]
            return float((x[max(at - 1, 0)] + x[min(at, len(x) - 1)]) / 2)

        everywhere = best(np.ones(len(labels), bool)) if len(labels) else 0.0
        self.cutoffs[:] = everywhere
        for language in range(len(LANGUAGE_IDS)):
            own = languages == language
            if min(labels[own].sum(), (1 - labels[own]).sum()) >= least:
                self.cutoffs[language] = best(own)

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        if self.table is None or not documents:
            return np.zeros(len(documents))
        x = self.logits(documents) - self.cutoffs[guess_languages(documents)] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> ConvolutionalClassifier:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id, read whole.

    Every fifth only calibrates the thresholds.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column(label),
                pa.array([word_ids(t).astype("<i4").tobytes() for t in texts(batch.column("text"))], pa.binary())],
                names=["doc_id", "label", "words"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", label, "text")
            .mapInArrow(run, "doc_id long, label int, words binary").toArrow().sort_by("doc_id"))
    documents = [np.frombuffer(w, "<i4").astype(np.int64) for w in rows["words"].to_pylist()]
    known = rows["label"].to_numpy().astype(np.int64)
    later = np.arange(len(known)) % 5 == 4
    model = ConvolutionalClassifier()
    model.fit([d for d, l in zip(documents, later) if not l], known[~later])
    model.calibrate([d for d, l in zip(documents, later) if l], known[later])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic",
                   sample: int = 16000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for all of ``docs(doc_id, text)``.

    ``labels(doc_id, label)`` teach the model, but for rows that ``held_out`` marks.
    """
    ship_python_code()
    # Plain arrays, as a broadcast object of this class could only be read where the package is installed.
    shared = docs.sparkSession.sparkContext.broadcast(vars(train(docs, labels.where(~held_out), label, sample)))

    def compute(values: list[bytes | None]) -> list:
        model = ConvolutionalClassifier()
        vars(model).update(shared.value)
        scores = [model.score([word_ids(v) for v in values[i:i + 500]]) for i in range(0, len(values), 500)]
        return [np.concatenate(scores or [np.zeros(0)])]

    scored = append_columns(docs.select("doc_id", "text"), "text", [StructField("score", DoubleType())], compute, drop=("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, chosen by checksum, never teaches."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                          F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
