"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The similarity of two sentences is the subsequence kernel summed over their words, approximated with
Nyström landmarks. A sentence's margin is therefore a sum over its words, and a task evaluates the
kernel once per distinct word. A document gets the score of its most toxic sentence, regardless of
its length.

Labels may apply to sentences or whole documents. Following multiple-instance learning (Andrews et
al., 2002), every sentence of a clean document is clean, and a toxic document is represented by its
most toxic sentences. Training alternates between using Spark to find each labelled document's
top-scoring sentences under the current model, and refitting the SVM on those sentences.
"""

import math
import random
import re
import string
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import partial
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketpanel.llm.string_kernel import Landmarks, SubsequenceKernel
from marketpanel.llm.svm import calibrate, sigmoid, fit_linear_svm
from marketpanel.llm.tasks import (
    Batches,
    arrow_udf_column,
    documents,
    materialize,
    text_slices,
)

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 10_000

# Longer sentences are split into consecutive chunks, and longer words into overlapping chunks.
SENTENCE_TOKENS = 32
WORD_LETTERS = 24

# A toxic document contributes its top sentence, plus others only if almost certainly toxic.
_MAX_TOXIC_SENTENCES = 3
_CERTAINTY = 0.99
# Priors: one word in a thousand is an insult, and nearly all documents that contain an insult
# are labelled toxic.
_INSULT_LOG_ODDS = -7
_LABELLED_TOXIC = 0.97

_MAX_CACHED_TOKENS = 1_200_000
_SENTENCE_END = re.compile(r"[.!?]\s")
_SPELLED_OUT = re.compile(r" \w \w \w(?: \w)+\b")
_LETTERS = re.compile(r"[^\W_]+")

Sentence = list[str]


def sentences(text: str) -> list[Sentence]:
    """Split text into sentences of lowercase tokens. A word s p e l l e d out becomes one token."""
    text = (
        _SENTENCE_END.sub("\n", f" {text.lower()} ")
        .replace(", ", " ")
        .replace("\n", " \n ")
    )
    text = _SPELLED_OUT.sub(lambda match: " " + match[0].replace(" ", ""), text)
    return [
        tokens[start : start + SENTENCE_TOKENS]
        for tokens in map(str.split, text.split("\n"))
        for start in range(0, len(tokens), SENTENCE_TOKENS)
    ]


def expand_token(token: str) -> list[str]:
    """Return a token's candidate words: the token without symbols, and the parts between them."""
    if token.isalnum() and len(token) <= WORD_LETTERS:
        return [token]
    parts = _LETTERS.findall(token)
    step = WORD_LETTERS // 2
    chunks = (
        word[start : start + WORD_LETTERS]
        for word in ("".join(parts), *(part for part in parts if len(part) > 3))
        for start in range(0, max(len(word) - step, bool(word)), step)
    )
    return list(dict.fromkeys(chunks))


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence classifier whose margin is -1 plus the words' weighted landmark similarities.

    The bias is fixed so that only the presence of words, never their absence, signals toxicity.
    """

    landmarks: Landmarks
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    _token_values: dict[str, float] = field(
        default_factory=dict, init=False, repr=False
    )

    def margins(self, texts: list[str]) -> list[list[tuple[float, Sentence]]]:
        """Return the ``(margin, sentence)`` pairs for each text."""
        tokenized_texts = [sentences(text) or [[]] for text in texts]
        self._evaluate(
            set().union(*(sentence for text in tokenized_texts for sentence in text))
        )
        get_token_value = self._token_values.__getitem__
        return [
            [
                (sum(map(get_token_value, set(sentence)), -1.0), sentence)
                for sentence in text
            ]
            for text in tokenized_texts
        ]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = np.array(
            [max(scored_sentences)[0] for scored_sentences in self.margins(texts)]
        )
        return sigmoid(self.slope * margins + self.intercept)

    def _evaluate(self, tokens: set[str]) -> None:
        if len(self._token_values) > _MAX_CACHED_TOKENS:
            self._token_values.clear()
        uncached = list(tokens.difference(self._token_values))
        expansions = [expand_token(token) for token in uncached]
        values = self.landmarks.similarities(
            [w for words in expansions for w in words], self.weights
        )
        token_indices = np.arange(len(uncached)).repeat(
            [len(words) for words in expansions]
        )
        self._token_values.update(
            zip(uncached, np.bincount(token_indices, values, len(uncached)).tolist())
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    num_landmarks: int = 320,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 1.0,
    num_passes: int = 3,
) -> ToxicityModel:
    """Fit a model to the rows of ``docs`` that have a label of 0 or 1 in ``labels``.

    At most ``max_documents`` are sampled, by a hash of the id. Null ids and other labels are
    ignored, and conflicting labels count as toxic. If either class is missing, the model scores
    every text with the smoothed fraction of toxic labels, which is 0.5 when there are no labels.

    Half of the ``num_landmarks`` landmarks are the words most indicative of toxic documents. The
    rest are the clean words most similar to those, so the SVM can learn to distinguish them.
    """
    sample_df = _sample_training_docs(
        documents(docs, id_col, text_col), labels, id_col, label_col, max_documents
    )
    total_count, toxic_count = sample_df.selectExpr(
        "count(*)", "count_if(toxic)"
    ).first()
    insult_probs = (
        _select_indicative_words(
            sample_df, toxic_count / total_count, num_landmarks // 2
        )
        if 0 < toxic_count < total_count
        else {}
    )
    if not insult_probs:
        odds = (toxic_count + 1) / (total_count - toxic_count + 1)
        return ToxicityModel(
            Landmarks([], kernel), np.zeros(0), slope=0, intercept=np.log(odds)
        )

    seed_landmarks = Landmarks(list(insult_probs), kernel)
    model = ToxicityModel(seed_landmarks, np.float32(list(insult_probs.values())))
    clean_sentences: set[tuple[str, ...]] = set()
    for pass_index in range(num_passes):
        scored_docs = _collect_most_toxic_sentences(
            sample_df, model, None if pass_index else insult_probs
        )
        clean_sentences |= {
            tuple(s) for row in scored_docs if not row.toxic for s in row.sentences
        }
        toxic_sentences = {
            tuple(s) for row in scored_docs if row.toxic for s in row.sentences
        }
        landmarks = Landmarks(
            [
                *insult_probs,
                *_find_similar_words(
                    clean_sentences, seed_landmarks, num_landmarks // 2
                ),
            ],
            kernel,
        )
        augmented_toxic, augmented_clean = _augment_examples(
            toxic_sentences, insult_probs
        )
        model = _fit_sentence_model(
            sorted(toxic_sentences | augmented_toxic),
            sorted(clean_sentences | augmented_clean),
            landmarks,
            cost,
        )

    scored_docs = _collect_most_toxic_sentences(sample_df, model)
    slope, intercept = calibrate(
        *np.array([(row.margin, row.toxic) for row in scored_docs]).T
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its text.

    Null or empty text is scored as an empty sentence. Null ids and duplicate rows are scored
    normally, and empty input returns no rows.
    """
    return _with_score(docs, model, id_col, text_col).select("doc_id", "score")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored_df = _with_score(docs, model, id_col, text_col)
    return scored_df.filter(F.col("score") < threshold).select("original.*")


def _with_score(
    docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str
) -> DataFrame:
    docs_df = documents(docs, id_col, text_col)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.scores(chunk)
                    for _, chunk in _decode_texts(texts)
                ]
            )
        )

    return docs_df.withColumn("score", arrow_udf_column(score_batch, "double", "text"))


def _decode_texts(texts: pa.Array):
    for row_slice, values in text_slices(texts, 2 << 20):
        yield row_slice, [value.decode(errors="replace") for value in values]


def _sample_training_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str,
    label_col: str,
    max_documents: int,
) -> DataFrame:
    label = F.col(label_col).cast("int")
    sampled_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .groupBy(F.col(id_col).cast("long").alias("doc_id"))
        .agg(F.max(label == 1).alias("toxic"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    # The broadcast side has at most ``max_documents`` rows.
    labelled_df = docs_df.join(F.broadcast(sampled_labels_df), "doc_id")
    # Drop near-duplicates, which would inflate word counts. They usually share a min phrase hash.
    phrases_expr = (
        r"filter(split(string(text), '[.\n]'), phrase -> length(phrase) > 40)"
    )
    minhash_expr = f"coalesce(array_min(transform({phrases_expr}, p -> xxhash64(p))), xxhash64(text))"
    return materialize(
        labelled_df.groupBy("toxic", F.expr(minhash_expr))
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("toxic", "first.*")
    )


def _select_indicative_words(
    sample_df: DataFrame, prior: float, max_words: int
) -> dict[str, float]:
    """Map the words most significantly associated with toxicity to their insult probabilities."""
    log_likelihood_ratio_expr = (
        f"toxic * ln(toxic / (toxic + clean) / {prior}D)"
        f" + coalesce(clean * ln(clean / (toxic + clean) / {1 - prior}D), 0)"
    )
    log_odds_expr = (
        f"toxic * ln({_LABELLED_TOXIC / prior}D)"
        f" + clean * ln({(1 - _LABELLED_TOXIC) / (1 - prior)}D)"
    )
    top_words_df = (
        sample_df.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic / (toxic + clean) > {prior}D")
        .orderBy(F.expr(log_likelihood_ratio_expr).desc(), "word")
        .limit(max_words)
        .selectExpr("word", log_odds_expr)
    )
    return {
        word: float(sigmoid(log_odds + _INSULT_LOG_ODDS))
        for word, log_odds in top_words_df.collect()
    }


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for row_slice, texts in _decode_texts(batch["text"]):
            for toxic, text in zip(batch["toxic"][row_slice].to_pylist(), texts):
                tokens = set().union(*sentences(text))
                counts[toxic].update(
                    {word for token in tokens for word in expand_token(token)}
                )
        if words := list(counts[True].keys() | counts[False].keys()):
            toxic, clean = (
                [counts[label][word] for word in words] for label in (True, False)
            )
            yield pa.record_batch({"word": words, "toxic": toxic, "clean": clean})


def _collect_most_toxic_sentences(
    sample_df: DataFrame, model: ToxicityModel, suspects: dict[str, float] | None = None
) -> list[Row]:
    """Collect each document's ``margin`` and the words of its top-scoring ``sentences``.

    If given, ``suspects`` (insult probability by word) replaces the model for toxic documents.
    """
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, toxic boolean, margin double, sentences array<array<string>>"
    try:
        return sorted(
            sample_df.mapInArrow(
                partial(_find_most_toxic_sentences, broadcast_model, suspects), schema
            ).collect()
        )
    finally:
        broadcast_model.destroy()


def _find_most_toxic_sentences(
    shared: Broadcast, suspects: dict[str, float] | None, batches: Batches
) -> Batches:
    model: ToxicityModel = shared.value

    def extract_words(sentence: Sentence) -> list[str]:
        words = sorted({word for token in sentence for word in expand_token(token)})
        if len(words) <= 4 * SENTENCE_TOKENS:
            return words
        # A very long token expands into many chunks, so keep only the highest-scoring ones.
        order = np.argsort(-model.landmarks.similarities(words, model.weights))
        return [words[i] for i in order[: 4 * SENTENCE_TOKENS]]

    def estimate_insult_prob(sentence: Sentence) -> float:
        return 1 - math.prod(
            1 - suspects.get(word, 0) for word in extract_words(sentence)
        )

    def select_top_sentences(
        is_toxic: bool, scored_sentences: list[tuple[float, Sentence]]
    ) -> tuple[float, list]:
        if is_toxic and suspects:
            scored_sentences = [
                (estimate_insult_prob(sentence) - _CERTAINTY, sentence)
                for _, sentence in scored_sentences
            ]
        (margin, top_sentence), *others = nlargest(
            _MAX_TOXIC_SENTENCES if is_toxic else 1, scored_sentences
        )
        return margin, [
            extract_words(top_sentence),
            *(extract_words(s) for m, s in others if m > 0),
        ]

    for batch in batches:
        for row_slice, texts in _decode_texts(batch["text"]):
            labels = {name: batch[name][row_slice] for name in ("doc_id", "toxic")}
            results = map(
                select_top_sentences, labels["toxic"].to_pylist(), model.margins(texts)
            )
            margins, top_sentences = zip(*results)
            top_sentences = pa.array(top_sentences, pa.list_(pa.list_(pa.string())))
            yield pa.record_batch(
                {**labels, "margin": margins, "sentences": top_sentences}
            )


def _augment_examples(
    toxic_sentences: set, suspects: dict[str, float]
) -> tuple[set, set]:
    """Generate extra toxic and clean examples from sentences with a high-confidence insult.

    Inserting a random letter into the insult keeps a sentence toxic; removing the insult makes it clean.
    """
    confident_insults = {word for word, prob in suspects.items() if prob > _CERTAINTY}
    rng = random.Random(0)

    def insert_random_letter(word: str) -> str:
        position = rng.randint(1, max(1, len(word) - 1))
        return word[:position] + rng.choice(string.ascii_lowercase) + word[position:]

    source_sentences = [
        sentence
        for sentence in sorted(toxic_sentences)
        if confident_insults.intersection(sentence)
    ]
    return (
        {
            tuple(
                insert_random_letter(w) if w in confident_insults else w
                for w in sentence
            )
            for sentence in source_sentences
        },
        {
            tuple(w for w in sentence if w not in confident_insults)
            for sentence in source_sentences
        },
    )


def _find_similar_words(
    clean_sentences, seed_landmarks: Landmarks, max_words: int
) -> list[str]:
    word_counts = Counter(word for sentence in clean_sentences for word in sentence)
    words = sorted(word_counts.keys() - set(seed_landmarks.words))
    weighted_similarity = seed_landmarks.similarities(words).max(axis=1) ** 2 * [
        word_counts[word] for word in words
    ]
    return [
        words[i] for i in np.argsort(-weighted_similarity, kind="stable")[:max_words]
    ]


def _fit_sentence_model(
    toxic_sentences: list, clean_sentences: list, landmarks: Landmarks, cost: float
) -> ToxicityModel:
    whitening = landmarks.whitening()
    examples = toxic_sentences + clean_sentences
    features = np.zeros((len(examples), whitening.shape[1]), np.float32)
    for start in range(0, len(examples), 1024):
        batch = examples[start : start + 1024]
        word_to_index = {word: i for i, word in enumerate(sorted(set().union(*batch)))}
        word_features = landmarks.similarities(list(word_to_index)) @ whitening
        for row_index, sentence in enumerate(batch, start):
            features[row_index] = word_features[
                [word_to_index[word] for word in sentence]
            ].sum(axis=0)
    labels = np.repeat([1.0, -1.0], [len(toxic_sentences), len(clean_sentences)])
    return ToxicityModel(
        landmarks, np.float32(whitening @ fit_linear_svm(features, labels, cost))
    )
