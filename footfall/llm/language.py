"""Language identification from a document's text, declared language and host.

For each language, posterior ∝ P(text) × P(declared language) × host prior. The last two are
estimated from the corpus itself, using each row's text-only prediction as a soft vote. The prior
is smoothed hierarchically (host, domain, suffix, corpus), so it dominates for short texts, while a
long text can override an incorrect declared language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    col,
    from_json,
    get,
    greatest,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from footfall.llm import web
from footfall.llm.documents import unwrap_documents
from footfall.llm.tasks import as_bytes, map_texts, ship_library
from footfall.operators.joins import SaltedRows, join_on
from footfall.session import materialize, store

# Country-code suffixes that raise a language's prior before any of their pages are observed.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Smoothing strength: the weight of the parent level's prior, as a pseudo-count of rows.
PRIOR_ROWS = 10.0
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of each text assumed to be language-neutral, such as names and code.
_FOREIGN_SHARE = 0.05
# Every byte appears in three trigrams, and would otherwise be counted three times.
_OVERLAP = 3
_LETTERS_ONLY_TABLE = bytes(
    n if n >= 128 or chr(n).isalpha() else ord(" ") for n in range(256)
)


def _trigram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and counts of the byte trigrams in each text's words."""
    for text in as_bytes(pc.ascii_lower(texts)):
        padded = b" %b " % text.translate(_LETTERS_ONLY_TABLE)
        data = np.frombuffer(padded, np.uint8).astype(np.uint32)
        trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[
            data[1:-1] != ord(" ")
        ]
        yield np.unique(
            trigrams * _FIBONACCI_MULTIPLIER >> 32 - _BUCKET_BITS, return_counts=True
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for lang, (buckets, counts) in zip(langs, _trigram_counts(batch["text"])):
            totals[lang][buckets] += counts
    for lang, counts in totals.items():
        if len(seen := np.flatnonzero(counts)):
            yield pa.record_batch(
                {"lang": [lang] * len(seen), "bucket": seen, "n": counts[seen]}
            )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes over hashed byte trigrams, with one row of log probabilities per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit the model on trigram counts from rows with non-null `lang` and `text`."""
        ship_library(docs.sparkSession)
        labelled = docs.select("lang", "text").dropna()
        lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        languages = sorted(row.lang for row in lang_rows)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has over {MAX_LANGUAGES} values")
        partial_counts = labelled.mapInArrow(
            _count_by_language, "lang string, bucket long, n long"
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), _BUCKETS))
        lang_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        background = (frequencies.sum(axis=0) + 1 / _BUCKETS) / (len(languages) + 1)
        smoothed = (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE * background
        return cls(languages, np.log(smoothed).astype(np.float32))

    def text_votes(self, text: Column) -> Column:
        """Return the full text's likelihoods scaled to sum to 1, or zeros if it has no letters."""

        def score_texts(texts: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(self.languages)))
            for row, (buckets, counts) in enumerate(_trigram_counts(texts)):
                if len(buckets):
                    log_probs = (
                        self.log_probabilities.take(buckets, axis=1) @ counts / _OVERLAP
                    )
                    probs[row] = np.exp(log_probs - np.logaddexp.reduce(log_probs))
            return pa.array(list(probs), pa.list_(pa.float64()))

        return map_texts(text, score_texts, "array<double>")

    def identify(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Predict each row's language from its `text`, `url` and `declared` language.

        Returns `passthrough_cols`, `language`, its posterior as `confidence`, and the text-only
        prediction `text_language`; passthrough columns with those names are replaced. Inputs that
        are null, have no letters or name an unknown language are ignored. Ties are broken by
        language name, ascending. Duplicate rows are preserved and each contributes a vote. A model
        with no languages predicts nulls, and empty input returns an empty DataFrame.
        """
        doc = struct(*passthrough_cols).alias("doc")
        if not self.languages:
            dtypes = {
                "language": "string",
                "confidence": "double",
                "text_language": "string",
            }
            return unwrap_documents(
                df.select(doc), {n: lit(None).cast(t) for n, t in dtypes.items()}
            )
        labels = lit(list(self.languages))
        scored = df.select(
            doc,
            web.host_of(col("url")).alias("host"),
            zeroifnull(array_position(labels, col("declared")))
            .cast("int")
            .alias("declared"),
            self.text_votes(col("text")).alias("vote"),
        )
        scored = store(scored, "language-votes")
        votes_by_declared = np.zeros((len(self.languages) + 1, len(self.languages)))
        for declared, votes in self._tally(scored, "declared", "vote").collect():
            votes_by_declared[declared] = votes

        likelihoods = _matrix_literal(_declaration_likelihoods(votes_by_declared))[
            col("declared")
        ]
        has_text = array_max("vote") > 0
        prior = self._host_prior(votes_by_declared.sum(axis=0))
        odds = when(has_text, _elementwise_product("setting", "vote")).otherwise(
            col("setting")
        )
        with_odds = (
            SaltedRows(scored, ["host"])
            .join(self._votes_around_hosts(scored), "left")
            .withColumn("setting", _elementwise_product(prior, likelihoods))
            .withColumn("odds", odds)
        )

        def argmax_language(weights: str) -> Column:
            return get(
                labels, (array_position(weights, array_max(weights)) - 1).cast("int")
            )

        results = {
            "language": argmax_language("odds"),
            "confidence": array_max("odds") / _total(col("odds")),
            "text_language": when(has_text, argmax_language("vote")),
        }
        return unwrap_documents(with_odds, results)

    def _tally(self, df: DataFrame, key: str, votes_col: str) -> DataFrame:
        sums = [F.sum(col(votes_col)[n]) for n in range(len(self.languages))]
        return (
            df.dropna(subset=key).groupBy(key).agg(array(*sums).alias(f"{key}_votes"))
        )

    def _votes_around_hosts(self, scored: DataFrame) -> DataFrame:
        """Return each host's vote totals at the host, domain and suffix levels."""
        host = col("host")
        levels = {"domain": web.domain_of(host), "suffix": web.suffix_of(host)}
        joined = hosts = materialize(
            self._tally(scored, "host", "vote").withColumns(levels)
        )
        for level in levels:
            joined = join_on(
                joined, self._tally(hosts, level, "host_votes"), [level], "left"
            )
        return joined

    def _host_prior(self, corpus_votes: np.ndarray) -> Column:
        """Smooth the prior from corpus down to host, excluding the row's own vote at each level."""
        probs = (corpus_votes + 1) / (corpus_votes + 1).sum()
        hints = [
            col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ()))
            for lang in self.languages
        ]
        weights = [
            when(hint, 1).otherwise(0) + float(p) for hint, p in zip(hints, probs)
        ]

        def update_prior(prior: Column, votes: Column) -> Column:
            counts = zip_with(
                votes, "vote", lambda total, own: greatest(total - own, lit(0))
            )
            return _normalize_weights(
                zip_with(counts, prior, lambda n, p: n + PRIOR_ROWS * p)
            )

        levels = array_compact(array("suffix_votes", "domain_votes", "host_votes"))
        return aggregate(levels, _normalize_weights(array(*weights)), update_prior)


def _declaration_likelihoods(votes_by_declared: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language). Row 0 is all ones and represents a missing declaration."""
    num_languages = votes_by_declared.shape[1]
    counts = (
        votes_by_declared[1:] + PRIOR_ROWS * np.eye(num_languages) + 1 / num_languages
    )
    return np.vstack([np.ones(num_languages), counts / counts.sum(axis=0)])


def _matrix_literal(rows: Iterable[np.ndarray]) -> Column:
    return from_json(lit(str([row.tolist() for row in rows])), "array<array<double>>")


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _total(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight)


def _normalize_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )
