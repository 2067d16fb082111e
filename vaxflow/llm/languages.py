"""Language identification for texts that may mix languages.

Each language is a distribution over letter trigrams.  A document is taken as
a mixture: every word comes from one language, and expectation-maximisation
estimates the languages' shares from the words' trigram likelihoods.  How many
languages a text has is decided by penalised likelihood: the likeliest ones
are added one at a time, and another is accepted only if it explains the words
better by more than a penalty that grows with the logarithm of their number.
The answer is the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.llm.tables import read_table
from vaxflow.llm.wordhash import chunks, find_words

#: Documents per language the trigrams are counted in, at most (about).
TRAINING_DOCUMENTS = 4_000
#: Languages learned at most, those with the most documents; bounds the model that every worker holds.
LEARNED_LANGUAGES = 200
TRIGRAM_SLOTS = 1 << 16
PENALTY = 3.0
ROUNDS = 12
UNKNOWN = "und"

_LETTERS = np.full(256, 32, dtype=np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalpha():
        _LETTERS[_b] = ord(chr(_b).lower()) if _b < 128 else _b


def _normalised(data: np.ndarray) -> np.ndarray:
    """Lower case, with everything but letters turned into spaces."""
    plain = _LETTERS[data]
    # Capitals of the Latin-1 range: C3 80..9E become C3 A0..BE.
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    plain[after] += 32
    return plain


def _trigrams(plain: np.ndarray) -> np.ndarray:
    """A slot per byte for the trigram centred on it."""
    padded = np.concatenate([[32], plain, [32]]).astype(np.uint32)
    code = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def trigram_counts(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS, languages: int = LEARNED_LANGUAGES) -> DataFrame:
    """``lang``, ``slot`` and ``n`` over a bounded sample of each language.

    Of more than ``languages`` labels, those with the most documents are learned.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")) \
        .orderBy(F.desc("documents"), "lang").limit(languages)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("documents")
    sample = known.join(F.broadcast(sizes), "lang").filter(draw < per_language * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows, data, offsets in chunks(batches, "text"):
            plain = _normalised(data)
            slots, inside = _trigrams(plain), plain != 32
            for i, lang in enumerate(rows.column(1).to_pylist()):
                own = slice(offsets[i], offsets[i + 1])
                counts.setdefault(lang, np.zeros(TRIGRAM_SLOTS, np.int64))
                counts[lang] += np.bincount(slots[own][inside[own]], minlength=TRIGRAM_SLOTS)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])],
                                             names=["lang", "slot", "n"])

    return sample.select("text", "lang").mapInArrow(run, "lang string, slot long, n long") \
        .groupBy("lang", "slot").agg(F.sum("n").alias("n"))


class LanguageMixture:
    """Trigram models of the known languages, and the mixture estimate."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        smooth = counts + 0.5
        self.log_chance = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def _word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of every word in every language, and words per text."""
        plain = _normalised(data)
        words = find_words(plain, offsets)
        if not len(words.starts):
            return np.zeros((0, len(self.names))), words.counts()
        slots, inside = _trigrams(plain), plain != 32
        scores = [np.add.reduceat(np.where(inside, row[slots], np.float32(0)), words.starts) for row in self.log_chance]
        # Neighbouring trigrams share letters, so their evidence counts less.
        return np.stack(scores, axis=1).astype(float) / 2, words.counts()

    def _shares(self, chance: np.ndarray, owner: np.ndarray, count: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation for all texts at once."""
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        first = np.cumsum(count) - count
        for _ in range(ROUNDS):
            part = shares[owner] * chance
            part /= part.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(part, first) / count[:, None]
        return shares, np.add.reduceat(np.log((shares[owner] * chance).sum(axis=1)), first)

    def estimate(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's share of words in every language; zero if not selected."""
        scores, counts = self._word_scores(data, offsets)
        found = np.zeros((len(counts), len(self.names)))
        texts = np.flatnonzero(counts)
        if not len(texts):
            return found
        count = counts[texts]
        chance = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        alone = np.add.reduceat(np.log(chance), np.cumsum(count) - count)
        found[texts, alone.argmax(axis=1)] = 1.0
        if len(self.names) == 1:
            return found
        owner = np.repeat(np.arange(len(texts)), count)
        rank = np.argsort(-self._shares(chance, owner, count, np.ones((len(texts), len(self.names))))[0], axis=1)
        reached, going = alone.max(axis=1), np.arange(len(texts))
        for languages in range(2, len(self.names) + 1):
            own = np.isin(owner, going)
            renumbered = np.searchsorted(going, owner[own])
            allowed = np.zeros((len(going), len(self.names)))
            np.put_along_axis(allowed, rank[going, :languages], 1.0, axis=1)
            shares, likelihood = self._shares(chance[own], renumbered, count[going], allowed)
            better = likelihood - reached[going] > PENALTY * np.log(count[going] + 1)
            going, shares = going[better], shares[better]
            reached[going] = likelihood[better]
            found[texts[going]] = shares
            if not len(going):
                break
        return found


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The languages of each document, learned from ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Returns ``doc_id``,
    ``lang_pred``, ``score`` (the language's share of the text) and
    ``languages`` (``lang`` and ``share`` of every language in the text, the
    largest share first), one row per input row.  A text that is NULL or has
    no letter is ``und`` and has no languages, and so is every text if nothing
    is labelled.  Labels beyond the ``LEARNED_LANGUAGES`` most frequent are
    never predicted.
    """
    counted = trigram_counts(labelled).toArrow()
    names = sorted(set(counted.column("lang").to_pylist()))
    table = np.zeros((len(names), TRIGRAM_SLOTS))
    table[np.searchsorted(names, counted.column("lang").to_pylist()) if names else [], counted.column("slot").to_numpy()] = \
        counted.column("n").to_numpy()
    model = docs.sparkSession.sparkContext.broadcast(LanguageMixture(names, table) if names else None)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = model.value
        for rows, data, offsets in chunks(batches, "text", 1 << 20):
            if mixture is None:
                found, shares = [UNKNOWN] * rows.num_rows, np.zeros((rows.num_rows, 0))
            else:
                shares = mixture.estimate(data, offsets)
                found = [mixture.names[i] for i in shares.argmax(axis=1).tolist()]
                latin = np.concatenate([[0], np.cumsum((_LETTERS[data] != 32) & (data < 128))])[offsets]
                for i in np.flatnonzero(np.diff(latin) == 0).tolist():
                    text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    if not any(c.isalpha() for c in text):
                        found[i], shares[i] = UNKNOWN, 0.0
            ranked = np.argsort(-shares, axis=1, kind="stable")
            ordered = np.take_along_axis(shares, ranked, axis=1)
            selected = ordered > 0
            lang = pa.array([mixture.names[i] for i in ranked[selected].tolist()], pa.string())
            each = pa.StructArray.from_arrays([lang, pa.array(ordered[selected], pa.float64())], names=["lang", "share"])
            ends = np.concatenate([[0], np.cumsum(selected.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.string()), pa.array(shares.max(axis=1, initial=0.0), pa.float64()),
                                              pa.ListArray.from_arrays(ends, each)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned without a held-out third."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
