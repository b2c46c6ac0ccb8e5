"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by rotating each letter
vector by its position and multiplying the results (binding). A text's profile is the sum of its
n-gram vectors (bundling), and a language's prototype is the sum of its text profiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    null_to_empty,
    pack_rows,
    unpack_rows,
)
from ratecast.llm.words import SLICE_BYTES, slice_batches
from ratecast.skew import join_dimension
from ratecast.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Letters are indexed by the low bits of their code points, so that an n-gram fits in one integer.
_LETTER_BITS = 16
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_NGRAM_BATCH_SIZE = 4096

# Lookup table mapping non-letters to spaces. It ends after the General Punctuation block, which covers most texts.
_SPACE = ord(" ")
_LETTERS = np.array(
    [code if chr(code).isalpha() else _SPACE for code in range(0x2070)], "<u2"
)

# Quantiles at one standard deviation below the median and at the median. Unlike moments, they are robust to outliers.
_LOW, _MIDDLE = 0.1587, 0.5

_MEASURES_SCHEMA = "size bigint, nearest bigint, projection double, noise double, affinities array<double>, lang bigint"


@dataclass(frozen=True)
class ProfileSpace:
    """Text encoder defined by its vector dimensions (a multiple of 64), n-gram length (1 to 4) and random seed."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.dimensions % 64
            or self.dimensions < 64 * self.n
            or not 1 <= self.n <= 64 // _LETTER_BITS
        ):
            raise ValueError(
                "n must lie between 1 and 4, and dimensions be a multiple of 64, at least 64 * n"
            )

    def letter_vectors(self) -> np.ndarray:
        """Return one bit-packed vector per letter. A set bit encodes -1, so XOR is equivalent to multiplication."""
        random_bytes = hashlib.shake_128(str(self.seed).encode()).digest(
            (self.dimensions // 8) << _LETTER_BITS
        )
        return np.frombuffer(random_bytes, np.uint64).reshape(1 << _LETTER_BITS, -1)

    def ngrams(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the n-grams of the lower-cased text in chunks, collapsing each run of non-letters to one space."""
        codes = np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
        )
        if codes.max() < len(_LETTERS):
            letters = _LETTERS.take(codes)
            is_letter = letters != _SPACE
        else:
            is_letter = np.char.isalpha(codes.view("<U1"))
            letters = np.where(is_letter, codes & _LETTER_MASK, _SPACE).astype("<u2")
        if not is_letter.any():
            return
        letters = letters[is_letter | np.concatenate(([True], is_letter[:-1]))]
        # Read an eight-byte sliding window at each position and mask it to the first n letters.
        padded = letters.tobytes() + "   ".encode("utf-16-le")
        windows = np.ndarray(
            max(len(letters) - self.n + 1, 1), "<u8", padded, strides=letters.itemsize
        )
        for start in range(0, len(windows), SLICE_BYTES):
            yield windows[start : start + SLICE_BYTES] & (
                (1 << _LETTER_BITS * self.n) - 1
            )

    def bundle(
        self, ngram_chunks: Iterable[np.ndarray], letter_vectors: np.ndarray
    ) -> np.ndarray:
        """Sum the vectors of all the given n-grams into one profile."""
        profile = np.zeros(self.dimensions, np.int64)
        for chunk in ngram_chunks:
            distinct, counts = np.unique(chunk, return_counts=True)
            counts = counts.astype(np.min_scalar_type(len(chunk)))
            profile += len(chunk)
            for start in range(0, len(distinct), _NGRAM_BATCH_SIZE):
                batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
                sign_bits = np.unpackbits(
                    self._bind(distinct[batch_slice], letter_vectors).view(np.uint8),
                    axis=1,
                )
                profile -= 2 * np.einsum(
                    "i,ij->j", counts[batch_slice], sign_bits
                ).astype(np.int64)
        return profile

    def _bind(self, ngrams: np.ndarray, letter_vectors: np.ndarray) -> np.ndarray:
        *prefix_letters, last_letters = (
            ngrams.view("<u2").reshape(len(ngrams), -1).T[: self.n]
        )
        ngram_vectors = letter_vectors.take(last_letters, axis=0)
        for shift, letters in enumerate(reversed(prefix_letters), start=1):
            vectors = letter_vectors.take(letters, axis=0)
            ngram_vectors ^= np.concatenate(
                [vectors[:, -shift:], vectors[:, :-shift]], axis=1
            )
        return ngram_vectors


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with one unit-length prototype per language, in alphabetical order.

    ``norms`` are the prototype lengths before normalisation. ``levels`` are set by :meth:`calibrate`.
    """

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    norms: np.ndarray
    levels: np.ndarray | None = None

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, space: ProfileSpace = ProfileSpace()
    ) -> LanguageModel:
        """Train on the full ``text`` of every row that has a letter and a non-null ``lang``, including duplicates.

        Profiles are pre-aggregated, so only one vector per partition and language is shuffled.
        More than ``MAX_LANGUAGES`` labels raise ``ValueError``, which bounds the size of the model.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            letter_vectors, sums = space.letter_vectors(), {}
            for batch in slice_batches(batches):
                for lang in pc.unique(batch["lang"]).to_pylist():
                    texts = (
                        batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                    )
                    if ngrams := [
                        chunk for text in texts for chunk in space.ngrams(text)
                    ]:
                        sums[lang] = sums.get(lang, 0) + space.bundle(
                            [np.concatenate(ngrams)], letter_vectors
                        )
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "profile": list(sums.values())}
                )

        examples = labelled_docs.select(
            F.col("lang").cast("string"), F.col("text").cast("binary")
        ).dropna()
        profile_rows = (
            examples.mapInArrow(
                aggregate_partition, "lang string, profile array<bigint>"
            )
            .select("lang", F.posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("dimension", "value")))[
                    "value"
                ].alias("profile")
            )
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(profile_rows) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} different values"
            )
        sums = np.array([row.profile for row in profile_rows], float).reshape(
            -1, space.dimensions
        )
        norms = np.linalg.norm(sums, axis=1)
        return cls(
            space, tuple(row.lang for row in profile_rows), sums / norms[:, None], norms
        )

    def calibrate(self, labelled_docs: DataFrame) -> LanguageModel:
        """Calibrate the rejection thresholds by scoring the full training set against every prototype.

        Cosine similarity grows with text length. *Affinity*, the mean projection of an n-gram onto
        the prototype, does not; only its variance shrinks. Each language gets three ``levels``: the
        median affinity of its own texts, the standard deviation of that affinity for one n-gram, and the
        median affinity of texts in the closest other language. A single-language model stays uncalibrated.
        """
        if not self.languages:
            return self
        return self._calibrated(
            self._measure(
                labelled_docs.filter(F.col("lang").isNotNull()), F.col("lang")
            )
        )

    def _measure(self, docs: DataFrame, lang: Column) -> DataFrame:
        """Materialize the prototype scores of each ``doc``, along with the index of its training label ``lang``."""
        space = self.space
        prototypes = self.prototypes
        norms = self.norms

        def score_text(
            text: bytes, label_index: int | None, letter_vectors: np.ndarray
        ) -> dict[str, object]:
            profile, n_ngrams = np.zeros(space.dimensions), 0
            for chunk in space.ngrams(text):
                profile += space.bundle([chunk], letter_vectors)
                n_ngrams += len(chunk)
            projections = np.einsum("ij,j->i", prototypes, profile)
            metrics = {
                "size": n_ngrams,
                "nearest": projections.argmax(),
                "projection": projections.max(),
            }
            if label_index is not None:
                # Leave-one-out: subtract the text from its own prototype, so that it scores like an unseen text.
                loo_prototype = (
                    np.rint(prototypes[label_index] * norms[label_index]) - profile
                )
                projections[label_index] = (loo_prototype * profile).sum() / max(
                    np.linalg.norm(loo_prototype), 1
                )
            # About sqrt(n_ngrams) if all n-grams are distinct. Repeats raise it, as they add no new evidence.
            noise = np.linalg.norm(profile) / space.dimensions**0.5
            return metrics | {
                "noise": noise,
                "affinities": projections / max(n_ngrams, 1),
            }

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            letter_vectors = space.letter_vectors()
            for batch in slice_batches(batches):
                rows = zip(batch["text"].to_pylist(), batch["lang"].to_pylist())
                metrics = pa.RecordBatch.from_pylist(
                    [score_text(*row, letter_vectors) for row in rows]
                )
                yield metrics.append_column("lang", batch["lang"]).append_column(
                    "doc", batch["doc"]
                )

        lang_index = (
            F.nullif(
                F.array_position(F.lit(list(self.languages)), lang.cast("string")),
                F.lit(0),
            )
            - 1
        )
        texts = docs.select(
            doc_key(),
            lang_index.alias("lang"),
            null_to_empty("text").cast("binary").alias("text"),
        )
        return materialize(
            texts.mapInArrow(score_partition, f"{_MEASURES_SCHEMA}, doc {DOC_KEY_TYPE}")
        )

    def _calibrated(self, metrics: DataFrame) -> LanguageModel:
        if len(self.languages) < 2:
            return self
        training_metrics = metrics.filter(
            F.col("lang").isNotNull() & (F.col("size") > 0)
        )
        scores = training_metrics.select(
            "lang", "size", F.posexplode("affinities").alias("prototype", "affinity")
        )
        is_own_lang = F.col("lang") == F.col("prototype")
        median = F.col("usual")
        medians = materialize(
            scores.groupBy("prototype", "lang")
            .agg(F.percentile_approx("affinity", _MIDDLE).alias("usual"))
            .groupBy("prototype")
            .agg(
                F.max(F.when(is_own_lang, median)).alias("own"),
                F.max(F.when(~is_own_lang, median)).alias("rival"),
            )
        )
        deviation = (F.col("affinity") - F.col("own")) * F.sqrt("size")
        stddev = (-F.percentile_approx(deviation, _LOW)).alias("scatter")
        stats = (
            join_dimension(scores.filter(is_own_lang), medians, "prototype")
            .groupBy(*medians.columns)
            .agg(stddev)
        )
        levels = np.zeros((len(self.languages), 3))
        for row in stats.fillna(0.0).take(MAX_LANGUAGES):
            levels[row.prototype] = row.own, row.scatter, row.rival
        return replace(self, levels=levels)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, the language nearest to the full text, and its cosine ``score``.

        Negative scores are clipped to 0, and ties resolve to the first language. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        space = self.space
        languages = self.languages
        prototypes = self.prototypes

        def classify_profile(profile: np.ndarray) -> tuple[str, float]:
            if not languages or not profile.any():
                return UNDETERMINED, 0.0
            cosines = np.einsum(
                "ij,j->i", prototypes, profile / np.linalg.norm(profile)
            )
            return languages[cosines.argmax()], min(max(cosines.max(), 0.0), 1.0)

        def classify_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_vectors = space.letter_vectors()
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            for texts in batches:
                profiles = (
                    space.bundle(space.ngrams(text.as_py()), letter_vectors)
                    for text in texts
                )
                yield pa.array(
                    [classify_profile(profile) for profile in profiles], result_type
                )

        return F.arrow_udf(classify_partition, "lang_pred string, score double")(
            null_to_empty(text).cast("binary")
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns of ``docs``, using only each row's text."""
        prediction = self.identify("text")
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_recognised(
        self, docs: DataFrame, min_deviations: float = 3.0
    ) -> DataFrame:
        """Return the rows whose text is in one of the model's languages, unchanged.

        The cosine similarity of unrelated profiles is around 0, with a standard deviation of
        ``1 / sqrt(dimensions)``. A score must exceed ``min_deviations`` standard deviations, which
        rejects ``und`` and other scripts. After :meth:`calibrate`, a text is also dropped if its affinity
        to the nearest language is closer to the competing language's level than to that language's own,
        and is more than ``min_deviations`` length-adjusted standard deviations below the latter.

        A model with no languages can't score texts, so it drops only those without a letter.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        return self._recognised(docs, self._measure(docs, F.lit(None)), min_deviations)

    def _recognised(
        self, docs: DataFrame, metrics: DataFrame, min_deviations: float
    ) -> DataFrame:
        size = F.col("size")
        noise_floor = min_deviations * F.col("noise")
        threshold = noise_floor
        if self.levels is not None:
            own_level, stddev, other_level = (
                F.lit(level.tolist())[F.col("nearest")] for level in self.levels.T
            )
            threshold = F.greatest(
                noise_floor,
                F.least(
                    size * (own_level + other_level) / 2,
                    size * own_level - stddev * noise_floor,
                ),
            )
        # Materialize the rejected keys so their size is known. If they are few, the join avoids shuffling the texts.
        rejected_keys = materialize(
            metrics.filter(F.col("projection") <= threshold).select("doc").distinct()
        )
        return unpack_rows(
            join_dimension(pack_rows(docs), rejected_keys, "doc", "left_anti")
        )

    @classmethod
    def keep_own_languages(
        cls, docs: DataFrame, min_deviations: float = 3.0
    ) -> DataFrame:
        """Run :meth:`fit`, :meth:`calibrate` and :meth:`keep_recognised` on one DataFrame, scoring each text once."""
        model = cls.fit(docs)
        if not model.languages:
            return model.keep_recognised(docs)
        metrics = model._measure(docs, F.col("lang"))
        return model._calibrated(metrics)._recognised(docs, metrics, min_deviations)
