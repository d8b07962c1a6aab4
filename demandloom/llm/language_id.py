"""Word-based language identification with character n-gram backoff (Jauhiainen et al., HeLI, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its longest known n-grams. Each text is assigned the language with the highest total word score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    greatest,
    inline,
    length,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.arrays import (
    split_on_whitespace,
    apply_in_slices,
    from_buffers,
    lengths_to_offsets,
    run_indices_and_positions,
    iter_slices,
    to_buffers,
)
from demandloom.llm.expressions import text_or_empty
from demandloom.operators.combining import union_by_name
from demandloom.operators.ordering import running_totals
from demandloom.shipping import ship_package
from demandloom.workspace import checkpoint_and_cleanup, checkpoint_to_parquet

UNDETERMINED = "und"

# Feature orders in backoff sequence: whole words, then character n-grams of each length.
WORD_ORDER = 0
ORDERS = (WORD_ORDER, 5, 4, 3, 2, 1)

# Longer words are represented only by their n-grams, which bounds the feature size.
MAX_WORD_LENGTH = 40

# Shorter n-grams occur in any text of a given script. Measuring in bytes lets two ideographs count as five Latin letters.
MIN_INFORMATIVE_BYTES = 5

# Words not held in memory are looked up in this many rounds, so only one round's shuffle is on disk at a time.
LOOKUP_ROUNDS = 3

_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "order": pa.int32(), "feature": pa.string(), "n": pa.int64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A feature vocabulary per order and a sparse vector of (feature ids, gains) per language.

    Feature ids are unique across orders. A gain is the log ratio of a feature's frequency to that of an unseen feature.

    A model too large for one task keeps only its most frequent words in memory. Its `table` then contains every
    `order` and `feature`, with one gain column per language, and is valid for the lifetime of the Spark session.
    """

    languages: Sequence[str]
    features: Sequence[pa.Array]
    gains: Sequence[tuple[np.ndarray, np.ndarray]]
    table: DataFrame | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score`, `n_words` and the fraction of `familiar` words for each text."""
        if self.table is not None:
            raise ValueError("Part of this model is in a table: use identify_languages")
        text_ids, word_ids, vocab = extract_words(texts)
        matched_word_ids, feature_ids, is_familiar = self._evidence(vocab)
        feature_counts = np.bincount(matched_word_ids, minlength=len(vocab))
        totals = np.zeros((len(self.languages) or 1, len(texts)))
        for total, gains in zip(totals, self._dense_gains(), strict=False):
            word_gains = np.bincount(
                matched_word_ids, gains[feature_ids], len(vocab)
            ) / np.maximum(feature_counts, 1)
            total += np.bincount(text_ids, word_gains[word_ids], len(texts))

        n_words = np.bincount(text_ids, minlength=len(texts))
        coverage = np.bincount(
            text_ids, feature_counts[word_ids] > 0, len(texts)
        ) / np.maximum(n_words, 1)
        score = coverage / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        best_lang_ids = np.where(
            n_words > 0, totals.argmax(axis=0), len(self.languages)
        )
        columns = [
            pa.array([*self.languages, UNDETERMINED]).take(best_lang_ids),
            pa.array(score),
            pa.array(n_words),
        ]
        familiar_ratio = pa.array(
            np.bincount(text_ids, is_familiar[word_ids], len(texts))
            / np.maximum(n_words, 1)
        )
        return pa.StructArray.from_arrays(
            [*columns, familiar_ratio], ["lang_pred", "score", "n_words", "familiar"]
        )

    def tally(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_words`, per-language gain `totals` for in-memory words, and unscored `leftover` words."""
        text_ids, word_ids, vocab = extract_words(texts)
        feature_ids = (
            pc.index_in(vocab, self.features[0]).fill_null(-1).to_numpy()[word_ids]
        )
        in_memory = feature_ids >= 0
        matched_text_ids = text_ids[in_memory]
        matched_feature_ids = feature_ids[in_memory]
        totals = np.array(
            [
                np.bincount(matched_text_ids, gains[matched_feature_ids], len(texts))
                for gains in self._dense_gains()
            ],
            float,
        )
        n_unscored = np.bincount(text_ids[~in_memory], minlength=len(texts))
        columns = [
            pa.array(np.bincount(text_ids, minlength=len(texts))),
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(totals), totals.T.ravel()
            ),
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_unscored),
                vocab.take(word_ids[~in_memory]).cast(pa.string()),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "totals", "leftover"])

    def _dense_gains(self) -> Iterator[np.ndarray]:
        return (
            np.bincount(feature_ids, gains, sum(map(len, self.features)))
            for feature_ids, gains in self.gains
        )

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return aligned word and feature ids from each word's first matching order, and a mask of familiar words."""
        is_familiar = np.zeros(len(words), bool)
        is_unmatched = np.ones(len(words), bool)
        offset = 0
        word_ids = []
        feature_ids = []
        for order, vocab in zip(ORDERS, self.features, strict=True):
            unmatched_ids = np.flatnonzero(is_unmatched)
            parent_indices, features = extract_features(
                words.take(unmatched_ids), order
            )
            vocab_indices = pc.index_in(features, vocab).fill_null(-1).to_numpy()
            word_ids.append(unmatched_ids[parent_indices[vocab_indices >= 0]])
            feature_ids.append(offset + vocab_indices[vocab_indices >= 0])
            is_unmatched[word_ids[-1]] = False
            is_informative = (
                pc.binary_length(features).to_numpy() >= MIN_INFORMATIVE_BYTES
            ) | (order == WORD_ORDER)
            is_familiar[
                unmatched_ids[parent_indices[is_informative & (vocab_indices >= 0)]]
            ] = True
            offset += len(vocab)
        return np.concatenate(word_ids), np.concatenate(feature_ids), is_familiar


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_features: int = 600_000,
) -> LanguageModel:
    """Train a model on word and n-gram counts from the full text of every labelled row, including duplicates.

    No features are pruned, so `max_features` does not affect predictions. A model with at most that many (language,
    feature) pairs is sent to every executor in full. Otherwise only the most frequent words are sent, up to one order's
    share of the limit, and the rest are looked up with joins. With no labelled words, the model has no languages.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        col(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    word_counts = _sum_counts(
        texts.dropna(subset="lang").mapInArrow(
            _count_words, from_arrow_schema(_COUNTS_SCHEMA)
        )
    )
    ngram_counts = _sum_counts(
        word_counts.mapInArrow(_count_ngrams, word_counts.schema)
    )
    counts = word_counts.where(length("feature") <= MAX_WORD_LENGTH).union(ngram_counts)
    stats = checkpoint_and_cleanup(
        counts.groupBy("lang", "order").agg(
            F.sum("n").alias("total"), count("*").alias("features")
        )
    )
    if len(ORDERS) * max(stats.select("lang").distinct().count(), 1) > max_features:
        raise ValueError(
            f"{lang_column} has too many values for a model of {max_features} features"
        )
    feature_counts = dict(stats.groupBy("lang").sum("features").collect())
    languages = sorted(feature_counts)

    # Smoothing: an unseen feature counts as 0.1 occurrences in the language with the most text.
    normalizers = stats.join(
        stats.groupBy("order").agg(F.max("total").alias("most")), "order"
    )
    gain = log(col("n") / col("total") * 10 * col("most")).cast("float").alias("gain")
    gains = counts.join(broadcast(normalizers), ["lang", "order"]).select(
        "lang", "order", "feature", gain
    )
    if sum(feature_counts.values()) <= max_features:
        return _build_model(languages, gains.toArrow())

    gain_columns = dict(zip(languages, _gain_columns(languages), strict=True))
    pivot_exprs = (
        F.max(when(col("lang") == lang, col("gain"))).alias(name)
        for lang, name in gain_columns.items()
    )
    table = checkpoint_to_parquet(gains.groupBy("order", "feature").agg(*pivot_exprs))
    entries = array(
        *(
            struct(lit(lang).alias("lang"), col(name).alias("gain"))
            for lang, name in gain_columns.items()
        )
    )
    word_entries = table.where(col("order") == WORD_ORDER).select(
        "order",
        "feature",
        F.filter(entries, lambda entry: entry.gain.isNotNull()).alias("entries"),
    )
    top_words = _select_top_words(word_entries, max_features // len(ORDERS))
    in_memory_model = _build_model(
        languages, top_words.select("order", "feature", inline("entries")).toArrow()
    )
    return replace(
        in_memory_model, table=table.fillna(0.0, list(gain_columns.values()))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `n_words`, based only on each row's full text.

    The score is the predicted language's probability times the fraction of words with any known feature, so a text
    in an unknown script scores 0. Ties are broken by language name. A text that is null or has no letters gets `und`
    with score 0, as does every text if the model has no languages. All rows, including duplicates, and all other
    columns are preserved. No shuffle is needed unless the model has a `table`.
    """
    predictions = _with_prediction(docs, model, text_column).drop(
        "lang_pred", "score", "n_words"
    )
    return predictions.select(
        "*", "_verdict.lang_pred", "_verdict.score", "_verdict.n_words"
    ).drop("_verdict")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
    min_familiar: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of `languages` (default: all known) with at least `min_score`.

    The score only compares known languages, so gibberish in their script scores well. At least `min_familiar` of the
    words must therefore be familiar: matched exactly, or by an n-gram of at least `MIN_INFORMATIVE_BYTES`.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    rows = docs.select(col(text_column).alias("text"), struct("*").alias("row"))
    predictions = (
        _with_prediction(rows, model, "text")
        .select("row", "_verdict.*")
        .where("n_words > 0")
    )
    if model.languages:
        target_languages = model.languages if languages is None else languages
        is_confident = (col("score") >= min_score) & (col("familiar") >= min_familiar)
        predictions = predictions.where(
            col("lang_pred").isin(*target_languages) & is_confident
        )
    return predictions.select("row.*")


def extract_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return each word's text index, each word's vocabulary index, and the vocabulary.

    A word is a lower-cased run of letters and marks with at least one letter.
    """
    text_ids, tokens = split_on_whitespace(texts)
    # Regular expressions are slow, so apply them only once per distinct whitespace-delimited token.
    subtokens = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(subtokens.flatten(), r"\pL")
    words = subtokens.flatten().filter(has_letter).dictionary_encode()
    words_per_token = np.bincount(
        pc.list_parent_indices(subtokens).filter(has_letter).to_numpy(),
        minlength=len(subtokens),
    )
    token_ids = tokens.indices.to_numpy()
    parent_indices, positions = run_indices_and_positions(words_per_token[token_ids])
    offsets = np.cumsum(words_per_token) - words_per_token
    return (
        text_ids[parent_indices],
        words.indices.to_numpy()[offsets[token_ids[parent_indices]] + positions],
        words.dictionary,
    )


def extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return the source word indices and features for one order. For orders 2 and up, spaces mark word boundaries."""
    if order == WORD_ORDER:
        return np.arange(len(words)), words
    padding = " " if order > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    data, _ = to_buffers(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lengths = pc.utf8_length(padded).to_numpy()
    word_ids, positions = run_indices_and_positions(np.maximum(lengths - order + 1, 0))
    char_starts = lengths_to_offsets(lengths)[word_ids] + positions
    starts = char_offsets[char_starts]
    sizes = char_offsets[char_starts + order] - char_offsets[char_starts]
    ngram_ids, byte_offsets = run_indices_and_positions(sizes)
    return word_ids, from_buffers(
        data[starts[ngram_ids] + byte_offsets], lengths_to_offsets(sizes)
    ).cast(pa.string(), safe=False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        text_ids, word_ids, vocab = extract_words(rows["text"])
        yield _build_counts_batch(
            rows["lang"].dictionary_encode().take(text_ids),
            WORD_ORDER,
            word_ids,
            vocab,
            None,
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["feature"])
    ):
        for order in ORDERS[1:]:
            word_ids, ngrams = extract_features(rows["feature"], order)
            ngrams = ngrams.dictionary_encode()
            langs = rows["lang"].dictionary_encode().take(word_ids)
            yield _build_counts_batch(
                langs,
                order,
                ngrams.indices.to_numpy(),
                ngrams.dictionary,
                rows["n"].to_numpy()[word_ids],
            )


def _build_counts_batch(
    langs: pa.DictionaryArray,
    order: int,
    feature_ids: np.ndarray,
    vocab: pa.Array,
    weights: np.ndarray | None,
) -> pa.RecordBatch:
    """Build one row per distinct (language, feature) pair, with its summed weights, or its count if unweighted."""
    pairs = pa.array(
        langs.indices.to_numpy().astype(np.int64) << 32 | feature_ids
    ).dictionary_encode()
    lang_ids, vocab_indices = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
    counts = np.bincount(pairs.indices.to_numpy(), weights).astype(np.int64)
    columns = [
        langs.dictionary.take(lang_ids),
        np.full(len(lang_ids), order),
        vocab.take(vocab_indices),
        counts,
    ]
    return pa.record_batch(columns, schema=_COUNTS_SCHEMA)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))
    )


def _select_top_words(words: DataFrame, limit: int) -> DataFrame:
    """Select the highest-gain words, up to a total of `limit` `entries`.

    There are far fewer distinct gains than words, so ranking gains first avoids sorting and storing all the rare words.
    """
    words = words.withColumns({"top": array_max("entries.gain"), "n": size("entries")})
    counts_by_gain = running_totals(
        words.groupBy("top").agg(F.sum("n").alias("n")), [desc("top")], {"n": col("n")}
    )
    min_gain = (
        counts_by_gain.where(col("running_n") - col("n") < limit)
        .agg(F.min("top"))
        .first()[0]
    )
    ranked = running_totals(
        words.where(col("top") >= min_gain), [desc("top"), "feature"], {"n": col("n")}
    )
    return ranked.where(col("running_n") <= limit)


def _build_model(languages: Sequence[str], entries: pa.Table) -> LanguageModel:
    features = []
    feature_ids = np.zeros(len(entries), np.int32)
    gains = entries["gain"].to_numpy()
    for order in ORDERS:
        order_mask = entries["order"].to_numpy() == order
        encoded = (
            entries.filter(order_mask)["feature"].combine_chunks().dictionary_encode()
        )
        feature_ids[order_mask] = sum(map(len, features)) + encoded.indices.to_numpy()
        features.append(encoded.dictionary)
    language_masks = (
        pc.equal(entries["lang"], language).to_numpy() for language in languages
    )
    return LanguageModel(
        languages,
        features,
        [(feature_ids[mask], gains[mask]) for mask in language_masks],
    )


def _gain_columns(languages: Sequence[str]) -> list[str]:
    return [f"gain_{i}" for i in range(len(languages))]


def _text_key(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _with_prediction(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> DataFrame:
    """Add a `_verdict` struct column with the fields returned by `predict`."""
    text = text_or_empty(text_column)
    if model.table is None:
        schema = "lang_pred string, score double, n_words long, familiar double"
        return docs.withColumn(
            "_verdict", apply_in_slices(docs.sparkSession, model.predict, text, schema)
        )
    predictions = _predict_with_joins(docs.select(text.alias("text")), model)
    packed = predictions.select(
        "_text_key", struct(*predictions.columns[1:]).alias("_verdict")
    ).hint("shuffle_hash")
    return (
        docs.withColumn("_text_key", _text_key(text))
        .join(packed, "_text_key", "left")
        .drop("_text_key")
    )


def _predict_with_joins(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one prediction per distinct `text`, keyed by `_text_key`. Equivalent to `predict` on the full model."""
    gain_columns = _gain_columns(model.languages)
    schema = "n_words long, totals array<double>, leftover array<string>"
    partial_score = apply_in_slices(
        texts.sparkSession, replace(model, table=None).tally, col("text"), schema
    )
    keyed = texts.select(
        _text_key(col("text")).alias("_text_key"), inline(array(partial_score))
    )
    partial_scores = checkpoint_to_parquet(
        keyed.withColumn("number", monotonically_increasing_id())
    )

    unscored_words = partial_scores.select("number", explode("leftover").alias("word"))
    lookup_scores = _sum_gains(
        unscored_words,
        _word_gains(unscored_words.select("word").distinct(), model),
        gain_columns,
    )
    in_memory_scores = partial_scores.withColumn(
        "held", col("n_words") - size("leftover")
    ).drop("leftover")
    totals = array(
        *(col("totals")[i] + col(name) for i, name in enumerate(gain_columns))
    )
    combined = (
        in_memory_scores.join(lookup_scores.hint("merge"), "number", "left")
        .fillna(0)
        .withColumn("totals", totals)
    )

    max_total = array_max("totals")
    n_words = greatest("n_words", lit(1))
    language = lit(list(model.languages))[array_position("totals", max_total) - 1]
    softmax_denominator = aggregate(
        "totals", lit(0.0), lambda acc, total: acc + exp(total - max_total)
    )
    predictions = combined.select(
        "_text_key",
        when(col("n_words") > 0, language).otherwise(UNDETERMINED).alias("lang_pred"),
        ((col("held") + col("found")) / n_words / softmax_denominator).alias("score"),
        "n_words",
        ((col("held") + col("n_familiar")) / n_words).alias("familiar"),
    )
    return checkpoint_and_cleanup(predictions.dropDuplicates(["_text_key"]))


def _sum_gains(
    unscored_words: DataFrame, gains: DataFrame, gain_columns: Sequence[str]
) -> DataFrame:
    """Look up unscored words and return the `found` and `n_familiar` counts and summed gains per text `number`."""

    def sum_by_text(df: DataFrame) -> DataFrame:
        return df.groupBy("number").agg(
            *(
                F.sum(name).alias(name)
                for name in ("found", "n_familiar", *gain_columns)
            )
        )

    def run_lookup_round(round_index: int) -> DataFrame:
        in_round = pmod(xxhash64("word"), lit(LOOKUP_ROUNDS)) == round_index
        scored = unscored_words.where(in_round).join(
            gains.where(in_round).hint("merge"), "word"
        )
        return checkpoint_to_parquet(
            sum_by_text(
                scored.selectExpr("*", "1 AS found", "int(is_familiar) AS n_familiar")
            )
        )

    return sum_by_text(union_by_name(map(run_lookup_round, range(LOOKUP_ROUNDS))))


def _word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each `word`'s mean feature gains from the model table, using the first order with a match."""
    gain_columns = _gain_columns(model.languages)
    word = col("word")
    results = []
    means = [avg(name).alias(name) for name in gain_columns]
    is_familiar = bool_or(
        (col("order") == WORD_ORDER)
        | (octet_length("feature") >= MIN_INFORMATIVE_BYTES)
    )

    def build_features(order: int) -> Column:
        padded = concat(lit(" "), word, lit(" ")) if order > 1 else word
        features = (
            array(word)
            if order == WORD_ORDER
            else regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))."), 1)
        )
        return transform(
            features,
            lambda feature: struct(lit(order).alias("order"), feature.alias("feature")),
        )

    # Few words back off past the longest n-grams, so all shorter orders share one join.
    for orders in (ORDERS[:1], ORDERS[1:2], ORDERS[2:]):
        words = checkpoint_to_parquet(
            words.join(results[-1].hint("merge"), "word", "left_anti")
            if results
            else words
        )
        word_features = words.select(
            "word", inline(concat(*map(build_features, orders)))
        )
        matched = word_features.join(
            model.table.where(col("order").isin(*orders)).hint("merge"),
            ["order", "feature"],
        )
        mean_gains = matched.groupBy("word", "order").agg(
            struct(*means, is_familiar.alias("is_familiar")).alias("gains")
        )
        if len(orders) > 1:
            mean_gains = mean_gains.groupBy("word").agg(
                max_by("gains", "order").alias("gains")
            )
        results.append(checkpoint_to_parquet(mean_gains.select("word", "gains.*")))
    return union_by_name(results)
