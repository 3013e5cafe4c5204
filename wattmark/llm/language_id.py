"""Language identification word by word, with a linear-chain conditional random field.

A word's features are its letter n-grams, its prefixes and suffixes, and its entry in a lexicon of
each language's frequent words. Only documents have labels, so the model is trained on spans of
different documents spliced together, from which it also learns the cost of switching language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.llm import batches, crf
from wattmark.llm.batches import mix, nested, run_starts, with_computed
from wattmark.scratch import held
from wattmark.session import tune

UNDETERMINED = "und"
RESULT = """
    lang_pred string, score double,
    lang_spans array<struct<first_word long, last_word long, lang string>>"""
# Each language has 2**16 weights, so no model that tasks receive is much over 250 MB.
HASH_BITS, MAX_LANGUAGES = 16, 1000
# Features take about fifty times the memory of their text.
CHUNK_BYTES = 3 * 2**19
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4
PURITY_LEVELS = 5
SPAN_WORDS = 16
SPANS_PER_CHAIN = 4
SPANS_PER_STEP = 192
# For the features' weights and for the transitions.
LEARNING_RATES = 0.05, 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size depends on the number of languages, not on the corpus."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every feature of some words, as parallel arrays of word number and feature number."""
        spaced = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
        letters = np.frombuffer(spaced.encode("utf-32-le"), "<u4").astype(np.uint64)
        is_space = letters == ord(" ")
        word_at = np.cumsum(is_space) - 1
        entries = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        owners = [np.arange(len(words))]
        features = [self.lexicon_features[entries]]

        grams = np.zeros(len(letters) + 1, np.uint64)
        for length in range(1, LONGEST_AFFIX + 2):
            grams = mix(grams[:-1], letters[length - 1 :])
            owner = word_at[: len(grams)]
            wanted = ~is_space if length == 1 else owner == word_at[length - 2 : -1]
            if length > LONGEST_NGRAM:
                wanted &= is_space[: len(grams)] | is_space[length - 1 :]
            owners.append(owner[wanted])
            features.append((grams[wanted] >> np.uint64(64 - HASH_BITS)).view(np.int64))
        return np.concatenate(owners), np.concatenate(features)

    def emissions(self, owners: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Each language's score for each of the words whose features these are."""
        return np.array(
            [np.bincount(owners, row[features]) for row in self.weights], np.float32
        )

    def label(self, texts: pa.Array) -> tuple:
        """The columns of `RESULT` for some texts."""
        words = _Words.of(texts)
        if not self.languages or not len(words.kind):
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
        starts = run_starts(words.text)
        emissions = self.emissions(*self.features(words.kinds)).take(words.kind, axis=1)
        chances = crf.marginals(emissions, starts, self.transitions)

        names = pa.array([*self.languages, UNDETERMINED])
        expected = np.array(
            [np.bincount(words.text, row, len(texts)) for row in chances]
        )
        total = expected.sum(axis=0)
        best = np.where(total > 0, expected.argmax(axis=0), len(self.languages))
        labels = chances.argmax(axis=0)
        opens = starts | run_starts(labels)
        spans = nested(
            np.bincount(words.text[opens], minlength=len(texts)),
            first_word=words.place[opens],
            last_word=words.place[np.roll(opens, -1)],
            lang=names.take(labels[opens]),
        )
        return (
            names.take(best),
            expected.max(axis=0) / np.where(total > 0, total, 1),
            spans,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word of `text`, which is the only column that is read. Adds:

    - `lang_spans`: the runs of words in one language, by their places among the text's tokens;
    - `lang_pred`: the language with the most expected words, the first by name on a tie;
    - `score`: that language's expected share of the words.

    A text that is null or has no letter is `und` with a score of 0 and no spans. So is every text
    if the model had nothing to learn from.
    """
    return with_computed(docs, model.label, RESULT, chunk_bytes=CHUNK_BYTES)


def train_language_model(
    labelled: DataFrame,
    sample_size: int = 8000,
    excerpt_chars: int = 500,
    lexicon_share: float = 5e-5,
    steps: int = 150,
) -> LanguageModel:
    """Learn from `text` and `lang`. Rows in which either is null teach nothing.

    The lexicon is counted over all rows. It holds the words that make up `lexicon_share` of some
    language, and so at most 1 / `lexicon_share` words per language. The weights are fitted on at
    most `sample_size` excerpts of `excerpt_chars` characters, drawn by hash from anywhere in the
    texts, about equally many per language. Copies of a text count as one there, so that they cannot
    crowd out the others. The order and partitioning of the rows do not matter.
    """
    tune(labelled.sparkSession, batches.TUNING)
    labelled = labelled.select(F.make_valid_utf8("text").alias("text"), "lang").dropna()
    distinct_texts = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    sizes = dict(distinct_texts.take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} distinct labels")
    languages = sorted(sizes)
    model = LanguageModel(
        languages,
        *_lexicon(labelled, languages, lexicon_share),
        np.zeros(
            (len(languages), 2**HASH_BITS + len(languages) * PURITY_LEVELS + 1),
            np.float32,
        ),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    if languages:
        excerpts = _excerpts(labelled, sizes, sample_size, excerpt_chars)
        words = _Words.of(excerpts["text"].combine_chunks())
        labels = pc.index_in(excerpts["lang"], pa.array(languages)).to_numpy()[
            words.text
        ]
        _fit(model, words.kinds.take(words.kind), labels, steps if len(labels) else 0)
    return model


@dataclass(frozen=True)
class _Words:
    """The tokens of some texts that have a letter, reduced to their letters in lower case.

    Each has the number of its `text`, its `place` among that text's tokens, and its `kind`, which
    points into `kinds`.
    """

    kinds: pa.Array
    kind: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        kinds = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"\PL+", ""
        )
        kind = encoded.indices.to_numpy()
        kept = np.flatnonzero(pc.binary_length(kinds).to_numpy()[kind])
        text = tokens.value_parent_indices().to_numpy()[kept]
        return cls(kinds, kind[kept], text, kept - tokens.offsets.to_numpy()[text])


def _lexicon(
    labelled: DataFrame, languages: list[str], share: float
) -> tuple[pa.Array, np.ndarray]:
    """The frequent words, and for each a feature that tells which language owns it, and how fully.

    One more feature follows, which stands for every other word.
    """

    def count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            words = _Words.of(chunk["text"])
            labels = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()[
                words.text
            ]
            pairs = words.kind.astype(np.int64) * len(languages) + labels
            pairs, counts = np.unique(pairs, return_counts=True)
            kind, label = np.divmod(pairs, len(languages))
            yield pa.record_batch(
                {"word": words.kinds.take(kind), "label": label, "n": counts}
            )

    in_chunks = labelled.mapInArrow(count_words, "word string, label long, n long")
    with held(in_chunks.groupBy("word", "label").agg(F.sum("n").alias("n"))) as counts:
        totals = dict(counts.groupBy("label").sum("n").collect())
        total = F.array(
            *(F.lit(totals.get(label, 1)) for label in range(len(languages) + 1))
        )
        frequent = counts.withColumn(
            "share", F.col("n") / F.get(total, F.col("label").cast("int"))
        )
        frequent = frequent.filter(
            (F.col("share") >= share) & (F.col("n") > 2)
        ).toArrow()

    lexicon = frequent["word"].combine_chunks().dictionary_encode()
    shares = np.zeros((len(lexicon.dictionary), max(1, len(languages))))
    shares[lexicon.indices.to_numpy(), frequent["label"].to_numpy()] = frequent[
        "share"
    ].to_numpy()
    purity = np.ceil(PURITY_LEVELS * (shares.max(axis=1) / shares.sum(axis=1))).astype(
        np.int64
    )
    entries = np.append(shares.argmax(axis=1) * PURITY_LEVELS + purity, 0)
    return lexicon.dictionary, 2**HASH_BITS + entries


def _excerpts(
    labelled: DataFrame, sizes: dict[str, int], count: int, length: int
) -> pa.Table:
    size = F.create_map(*(F.lit(item) for pair in sizes.items() for item in pair))[
        F.col("lang")
    ]
    draw = F.pmod(F.xxhash64("text", "lang"), F.lit(2**52)) / 2**52 * size
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - length, F.lit(0)) + 1) + 1
    )
    return (
        labelled.filter(draw < count / len(sizes))
        .select(
            draw.alias("draw"), "lang", F.substring("text", start, length).alias("text")
        )
        .distinct()
        .orderBy("draw", "lang", "text")
        .limit(count)
        .toArrow()
    )


def _fit(model: LanguageModel, words: pa.Array, labels: np.ndarray, steps: int) -> None:
    """Raise the likelihood of spliced chains by AdaGrad, changing the model's arrays in place."""
    random = np.random.default_rng(0)
    starts = (
        np.arange(SPANS_PER_STEP * SPAN_WORDS) % (SPANS_PER_CHAIN * SPAN_WORDS) == 0
    )
    parameters = model.weights, model.transitions
    squares = [np.ones_like(values) for values in parameters]
    for _ in range(steps):
        firsts = random.integers(len(labels), size=(SPANS_PER_STEP, 1))
        chosen = (firsts + np.arange(SPAN_WORDS)).ravel() % len(labels)
        owners, features = model.features(words.take(chosen))
        by_emission, by_transition = crf.gradients(
            model.emissions(owners, features), starts, model.transitions, labels[chosen]
        )
        by_weight = [
            np.bincount(features, row[owners], model.weights.shape[1])
            for row in by_emission
        ]
        slopes = np.array(by_weight, np.float32), by_transition
        for values, square, slope, rate in zip(
            parameters, squares, slopes, LEARNING_RATES
        ):
            square += slope**2
            values += rate * slope / np.sqrt(square)
