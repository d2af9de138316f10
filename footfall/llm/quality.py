"""A document quality classifier, trained on a bounded sample and applied to untruncated texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, size, xxhash64

from footfall.llm.nbsvm import Nbsvm
from footfall.llm.tasks import map_texts
from footfall.llm.words import Words, distinct, ngram_hashes, mix64
from footfall.operators.ranking import top_per_group
from footfall.session import materialize

FEATURE_BITS = 20
KEEP_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_FEATURES = 16_000_000

_WORD_NGRAMS = 2
_SHAPE_NGRAMS = 4

# Word shape class of each byte: uppercase letter, other letter or digit. Other bytes are unchanged.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


def _word_shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    vocabulary = words.vocabulary.cast(pa.large_binary())
    _, offset_buffer, data = vocabulary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(vocabulary) + 1)
    classes = _BYTE_CLASSES[np.frombuffer(data or b"", np.uint8)].astype(np.uint64)
    shapes = (classes[offsets[:-1]] << 16 | classes[offsets[1:] - 1] << 8)[words.codes]
    is_repeat = np.diff(words.codes, prepend=-1, append=-1) == 0
    is_repeat[words.offsets] = False
    return mix64(shapes + is_repeat[:-1])


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's word n-grams and word shape n-grams to distinct feature indices.

    Shape features capture all-caps text, tables and repetition, even for out-of-vocabulary words.
    """
    words = Words.of(texts)
    token_streams = [
        (words.hashes(pc.ascii_lower(words.vocabulary)), _WORD_NGRAMS),
        (_word_shape_hashes(words), _SHAPE_NGRAMS),
    ]
    feature_ids = [
        (lookahead, (mix64(ngrams) >> (64 - FEATURE_BITS)).astype(np.int32))
        for tokens, max_n in token_streams
        for lookahead, ngrams in enumerate(ngram_hashes(tokens, max_n))
    ]
    return [
        distinct(
            np.concatenate([ids[start : max(start, end - n)] for n, ids in feature_ids])
        )
        for start, end in words.spans()
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is high quality, using only its text."""

    model: Nbsvm

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        cost: float = 0.25,
        max_examples: int = MAX_EXAMPLES,
        max_example_features: int = MAX_EXAMPLE_FEATURES,
    ) -> QualityClassifier:
        """Train on documents and a table of `doc_id` and `label` (1 for good, 0 for bad).

        Each id is labelled by majority vote; ties, nulls and other values are ignored. An id with
        multiple texts yields one example. Training uses a deterministic random sample of whole
        documents, limited to `max_examples` examples and `max_example_features` features in total.
        With too few labels, every text gets the class prior as its score, or 0.5 if there are none.
        """
        examples = _sample_training_examples(docs, labels, max_examples)
        sizes = examples.select("draw", size("features").alias("size"))
        totals = sizes.withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        cutoff = (
            totals.filter(col("total") <= max_example_features)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample = examples.filter(col("draw") <= lit(cutoff)).toArrow()
        order = np.argsort(sample["draw"].to_numpy())
        features = [sample["features"][row].values.to_numpy() for row in order]
        return cls(
            Nbsvm.fit(
                features, sample["label"].to_numpy()[order], 1 << FEATURE_BITS, cost
            )
        )

    def score(self, text: Column | str) -> Column:
        """Score the full text. Null and empty texts are scored as having no features."""
        model = self.model
        return map_texts(
            text,
            lambda texts: pa.array(model.probabilities(text_features(texts))),
            "double",
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Return rows whose `text` scores at least `threshold`, unchanged and with duplicates."""
        return docs.filter(self.score("text") >= threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, count: int
) -> DataFrame:
    """Return `label` and `features` for the `count` labelled ids with the lowest hash (`draw`)."""
    valid = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    votes = (
        valid.groupBy("doc_id").agg(avg("label").alias("vote")).filter("vote != 0.5")
    )
    majority_labels = votes.select(
        "doc_id",
        F.round("vote").cast("int").alias("label"),
        xxhash64("doc_id").alias("draw"),
    )
    sampled_labels = broadcast(majority_labels.orderBy("draw").limit(count))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = map_texts(
        "text",
        lambda batch: pa.array(text_features(batch), pa.list_(pa.int32())),
        "array<int>",
    )
    deduplicated = top_per_group(texts, ["doc_id"], [xxhash64("text")], 1)
    return materialize(deduplicated.select("draw", "label", features.alias("features")))
