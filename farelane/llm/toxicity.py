"""Deobfuscate texts and score them for toxicity.

The score is a noisy-OR over terms (whole words or word prefixes): each occurrence of a term has an
independent probability of making the text toxic. As a result, surrounding benign text cannot dilute
an insult, and length alone cannot raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from farelane.llm.characters import (
    LOT_BYTES,
    CharacterModel,
    is_alphanumeric,
    to_symbols,
)
from farelane.llm.corpus import select_id_and_text, repartition_if_small, text_or_empty
from farelane.llm.deobfuscation import restore
from farelane.llm.ragged import RaggedArray, is_run_start
from farelane.llm.shingles import shingle_sets
from farelane.llm.workers import convert_in_batches, iter_batch_slices, prepare_workers
from farelane.operators.dedupe import first_per_key
from farelane.operators.reuse import materialize

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
MAX_TERMS = 8192
STEM_LENGTHS = (5, 6, 7)
MAX_TERM_FREQUENCY = 3

# A term must occur in at least this many toxic examples, and in more toxic than clean ones.
MIN_SUPPORT = 2
# Expected number of truly toxic terms among all words and stems in toxic examples. The larger the
# vocabulary, the more evidence is needed to rule out a spurious correlation.
EXPECTED_TOXIC_TERMS = 60
# Smoothing pseudo-count: a truly toxic term is treated as also occurring alone in this many toxic
# examples and in as many clean ones.
PRIOR_EXAMPLES = 0.25
MIN_TRUSTED_PROBABILITY = 0.95
FIT_ROUNDS, FIT_STEP = 600, 0.1
MIN_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model that scores a text as 1 - exp(-(`base` + sum of matched term `weights`)).

    Each term in `cues` counts up to `MAX_TERM_FREQUENCY` times. A trailing space marks a whole
    word. Long texts match many low-confidence terms by chance, so in texts longer than
    `ordinary_bytes` only high-confidence (`trusted`) terms keep their full weight.
    """

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    trusted: np.ndarray
    base: float
    ordinary_bytes: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit the character model on all `docs` and the term weights on `labels` (doc_id, toxic).

        Terms are learned from a uniform sample of at most `max_examples` labelled documents, with
        near-duplicates counted once. Null ids and labels are ignored, and a document with
        conflicting labels is treated as toxic. Without toxic examples, every score is 0.
        """
        char_model = CharacterModel.fit(docs)
        bool_labels = labels.select(
            "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
        )
        doc_labels = (
            bool_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        examples = repartition_if_small(select_id_and_text(docs)).join(
            broadcast(sample), "doc_id"
        )
        deobfuscated = deobfuscate_text(docs.sparkSession, char_model).alias("text")
        examples = _deduplicate_examples(
            examples.select("doc_id", deobfuscated, "toxic")
        )

        candidates = _select_candidate_terms(examples)
        terms = candidates["cue"].combine_chunks()
        toxic_features = _featurize_examples(examples.where("toxic"), terms)
        stats = examples.agg(count_if(~col("toxic")), avg(octet_length("text")))
        num_clean, mean_bytes = stats.first()
        toxic_rate = (len(toxic_features.counts) + 1) / (
            len(toxic_features.counts) + num_clean + 2
        )
        posteriors = _estimate_term_posteriors(candidates, toxic_rate)
        weights, bias = _fit_noisy_or(candidates, posteriors, toxic_features, num_clean)
        selected = weights >= MIN_WEIGHT
        length_threshold = 2 * (mean_bytes or 1)
        trusted = posteriors[selected] >= MIN_TRUSTED_PROBABILITY
        return cls(
            char_model,
            terms.filter(selected),
            weights[selected],
            trusted,
            bias,
            length_threshold,
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        matches = convert_in_batches(
            texts,
            lambda batch: _find_terms(self.cues, restore(batch, self.characters)),
            LOT_BYTES,
        )
        row_ids, term_ids = _cap_occurrences(
            MAX_TERM_FREQUENCY, matches.rows, matches.values
        )
        length_norm = np.minimum(
            self.ordinary_bytes / pc.binary_length(texts).to_numpy()[row_ids], 1
        )
        weights = self.weights[term_ids] * np.where(
            self.trusted[term_ids], 1, length_norm
        )
        return -np.expm1(-self.base - np.bincount(row_ids, weights, len(texts)))

    def score(self, spark: SparkSession) -> Column:
        """Return a column scoring the full `text`. Null or empty texts are scored on `base` only."""
        model = prepare_workers(spark).sparkContext.broadcast(self)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(model.value.score_texts(texts))

        return toxicity(text_or_empty())


def deobfuscate_text(spark: SparkSession, char_model: CharacterModel) -> Column:
    """Return a column with `text` lowercased and deobfuscated."""
    model = prepare_workers(spark).sparkContext.broadcast(char_model)

    @arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        return convert_in_batches(
            texts, partial(restore, model=model.value), LOT_BYTES
        ).to_texts()

    return deobfuscate_udf(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 to every row, including duplicates. It depends only on the text."""
    return repartition_if_small(docs).withColumn(
        "score", model.score(docs.sparkSession)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring below `threshold`, unchanged. Duplicates are kept or dropped together."""
    return repartition_if_small(docs).where(model.score(docs.sparkSession) < threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples within each label by minimum, then maximum, shingle hash.

    Otherwise every rare word in a heavily duplicated toxic text would look like a toxic term.
    """

    @arrow_udf("array<long>")
    def min_max_hash_udf(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, width=3).split()
        min_max = [
            np.append(hashes[:1], hashes[-1:]).view(np.int64) for hashes in hash_sets
        ]
        return pa.array(min_max, pa.list_(pa.int64()))

    with_row_ids = materialize(
        examples.withColumn("row", monotonically_increasing_id()), "examples"
    )
    deduped = with_row_ids.select(
        "doc_id", "row", "toxic", min_max_hash_udf("text").alias("extremes")
    )
    for hash_idx in range(2):
        deduped = first_per_key(
            deduped, ["toxic", get("extremes", hash_idx)], ["doc_id"]
        )
    # Safe to broadcast: with one row per sampled id, this is no larger than the sample.
    deduped = materialize(
        deduped.groupBy("doc_id").agg(F.min("row").alias("row")), "distinct-examples"
    )
    return with_row_ids.join(broadcast(deduped), "row", "left_semi")


def _extract_terms(deobfuscated: RaggedArray) -> tuple[RaggedArray, list[pa.Array]]:
    """Return each text's word ids, plus the whole-word and stem terms indexed by word id."""
    chars = np.where(
        is_alphanumeric(to_symbols(deobfuscated.values)), deobfuscated.values, ord(" ")
    )
    tokens = pc.ascii_split_whitespace(
        RaggedArray(chars, deobfuscated.counts).to_texts()
    )
    words = tokens.flatten().dictionary_encode()
    word_forms = [pc.binary_join_element_wise(words.dictionary, "", " ")]
    for length in STEM_LENGTHS:
        stem = pc.utf8_slice_codeunits(words.dictionary, 0, length)
        word_forms.append(
            pc.if_else(pc.equal(pc.utf8_length(stem), length), stem, None)
        )
    return (
        RaggedArray(words.indices.to_numpy(), tokens.value_lengths().to_numpy()),
        word_forms,
    )


def _find_terms(terms: pa.Array, deobfuscated: RaggedArray) -> RaggedArray:
    """Return the indices into `terms` that each text matches, with one entry per occurrence."""
    return _lookup_term_occurrences(terms, *_extract_terms(deobfuscated))


def _lookup_term_occurrences(
    terms: pa.Array, words: RaggedArray, word_forms: list[pa.Array]
) -> RaggedArray:
    term_ids = pc.index_in(pa.concat_arrays(word_forms), terms).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(len(word_forms), -1).T
    terms_by_word = RaggedArray(term_ids[term_ids >= 0], (term_ids >= 0).sum(axis=1))
    matched_words = words.where(terms_by_word.counts[words.values] > 0)
    return terms_by_word.take(matched_words.values).joined(matched_words.counts)


def _cap_occurrences(
    max_count: int, row_ids: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row, item) pairs, keeping at most `max_count` occurrences of each."""
    pairs = np.sort(row_ids << 32 | items)
    mask = np.ones(len(pairs), bool)
    mask[max_count:] = pairs[max_count:] != pairs[:-max_count]
    return pairs[mask] >> 32, pairs[mask] & 0xFFFFFFFF


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), 4 * LOT_BYTES
        ):
            deobfuscated = RaggedArray.of_code_points(
                batch["text"][batch_slice].to_pylist()
            )
            words, word_forms = _extract_terms(deobfuscated)
            terms = pc.unique(pa.concat_arrays(word_forms)).drop_null()
            matches = _lookup_term_occurrences(terms, words, word_forms)
            row_ids, term_ids = _cap_occurrences(
                MAX_TERM_FREQUENCY, matches.rows, matches.values
            )
            is_first = is_run_start(row_ids) | is_run_start(term_ids)
            is_toxic = batch["toxic"][batch_slice].to_numpy(zero_copy_only=False)[
                row_ids
            ]
            masks = {
                "toxic": is_first & is_toxic,
                "clean": is_first & ~is_toxic,
                "clean_uses": ~is_toxic,
            }
            count_by_term = partial(np.bincount, minlength=len(terms))
            counts = {
                name: count_by_term(term_ids[mask]) for name, mask in masks.items()
            }
            yield pa.record_batch({"cue": terms, **counts})


def _select_candidate_terms(examples: DataFrame) -> pa.Table:
    """Return the top `MAX_TERMS` terms with their example counts, `clean_uses` and `prior_odds`."""
    counts = examples.mapInArrow(
        _count_terms, "cue string, toxic long, clean long, clean_uses long"
    )
    totals = counts.groupBy("cue").sum().toDF(*counts.columns)
    totals = materialize(totals.where("toxic > 0"), "cue-counts")
    totals = totals.withColumn(
        "prior_odds", lit(EXPECTED_TOXIC_TERMS / max(totals.count(), 1))
    )
    candidates = totals.where(
        f"toxic >= {MIN_SUPPORT} AND toxic > clean AND cue != ' '"
    )
    return (
        candidates.orderBy(col("clean") - col("toxic"), "cue")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _featurize_examples(examples: DataFrame, terms: pa.Array) -> RaggedArray:
    """Return each example's term occurrences as ids, plus a bias feature with id `len(terms)`."""

    @arrow_udf("array<long>")
    def find_terms_udf(texts: pa.Array) -> pa.Array:
        matches = convert_in_batches(
            texts,
            lambda batch: _find_terms(
                terms, RaggedArray.of_code_points(batch.to_pylist())
            ),
            LOT_BYTES,
        )
        row_ids, term_ids = _cap_occurrences(
            MAX_TERM_FREQUENCY, matches.rows, matches.values
        )
        return RaggedArray(
            term_ids, np.bincount(row_ids, minlength=len(texts))
        ).to_lists()

    features = examples.select(
        array_append(find_terms_udf("text"), lit(len(terms)).cast("long"))
    )
    return RaggedArray.of_lists(features.toArrow().column(0).combine_chunks())


def _fit_noisy_or(
    candidates: pa.Table,
    posteriors: np.ndarray,
    toxic_features: RaggedArray,
    num_clean: int,
) -> tuple[np.ndarray, float]:
    """Fit term weights and the bias by maximum likelihood, using damped multiplicative updates.

    The loss for a clean example is the sum of its weights, so only clean occurrence counts are
    needed. Low-confidence terms are penalised more, so they gain weight only when no other term
    explains an example.
    """
    pseudo_counts = np.append(PRIOR_EXAMPLES * posteriors, 0)
    clean_occurrences = candidates["clean_uses"].to_numpy()
    penalties = np.append(
        clean_occurrences + PRIOR_EXAMPLES / posteriors, num_clean + 1
    )

    def log_likelihood_grad(activations: np.ndarray) -> np.ndarray:
        return 1 / np.expm1(np.clip(activations, 1e-9, 30))

    weights = np.full(len(penalties), 0.05)
    row_ids = toxic_features.rows
    for _ in range(FIT_ROUNDS):
        activations = np.bincount(
            row_ids, weights[toxic_features.values], len(toxic_features.counts)
        )
        gradient = np.bincount(
            toxic_features.values,
            log_likelihood_grad(activations)[row_ids],
            len(weights),
        )
        weights *= (
            (gradient + pseudo_counts * log_likelihood_grad(weights)) / penalties
        ) ** FIT_STEP
    # Round away floating-point noise so the model does not depend on example order.
    return weights[:-1].round(6), round(float(weights[-1]), 6)


def _estimate_term_posteriors(candidates: pa.Table, toxic_rate: float) -> np.ndarray:
    """Estimate P(term is toxic) from the likelihood ratio of its own vs. the overall toxic rate."""
    num_toxic = candidates["toxic"].to_numpy()
    num_clean = candidates["clean"].to_numpy()
    term_rate = np.maximum((num_toxic + 1) / (num_toxic + num_clean + 2), toxic_rate)
    log_ratio = num_toxic * np.log(term_rate / toxic_rate) + num_clean * np.log(
        (1 - term_rate) / (1 - toxic_rate)
    )
    return 1 / (1 + np.exp(-log_ratio) / candidates["prior_odds"].to_numpy())
