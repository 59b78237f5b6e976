"""Language identification by cross-parsing entropy.

A text is parsed into phrases, each the longest string that also occurs in a
language's reference text.  A text in that language needs few phrases, as its
words and endings are there; in another language it breaks into short ones.
The language with the fewest phrases, normalised by the length of the text,
wins.  A phrase costs the same in every language, so a label with hardly any
text gains nothing by it.

The reference is a bounded sample: ``SAMPLE_ROWS`` whole labelled texts of each
language at most, chosen by a hash of doc_id among those of up to ``TEXT_BYTES``
bytes; longer ones are taken only where there are no others.  A suffix automaton of it answers longest matches one character at a time, and
all texts of a batch are parsed side by side in arrays.  Every text is parsed
whole, in segments of ``SEGMENT`` bytes.

Defined results: a null text, or one without any letter, is ``und`` with score
0, and so is every text when nothing labelled is there to learn from.  Ties go
to the language first in alphabetical order.  Repeated rows are predicted
each.  Labels, sources and ids are never inputs of a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import blocks
from rollcall.llm.textbytes import slices

FOLDS = 5
# Whole texts that each language is learnt from, and how long they are if there are enough such texts.
SAMPLE_ROWS = 16
TEXT_BYTES = 4096
SEGMENT = 512
UNKNOWN = "und"
_PREDICTED = "doc_id long, held_out boolean, lang_pred string, score double"

# Letters a to z and bytes of other scripts have a symbol each; everything else is a gap.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:] = np.arange(27, 155)
_SYMBOLS, _PADDING = 156, 155


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case text as symbols with runs of gaps made one, and row offsets."""
    found = _SYMBOL[data]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
    before = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], before[offsets]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of every state; a string occurs in ``text`` if it leads from state 0 to anywhere."""
    steps, links, lengths, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        state = len(steps)
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = links[at]
        if at >= 0:
            known = steps[at][symbol]
            if lengths[known] == lengths[at] + 1:
                links[state] = known
            else:
                split = len(steps)
                steps.append(dict(steps[known]))
                links.append(links[known])
                lengths.append(lengths[at] + 1)
                links[known] = links[state] = split
                while at >= 0 and steps[at].get(symbol) == known:
                    steps[at][symbol] = split
                    at = links[at]
        last = state
    return steps


@lru_cache(maxsize=4)
def _parser(references: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """One transition table for all languages, their first states, and the symbols in use.

    An entry is the next state's offset in the table; it is negative where the
    text leaves the reference and a new phrase begins with the symbol.
    """
    used = sorted({symbol for text in references for symbol in text})
    rank = np.full(_SYMBOLS, len(used), np.int64)
    rank[used] = np.arange(len(used))
    width = len(used) + 2
    rank[_PADDING] = width - 1
    tables, roots, size = [], [], 0
    for text in references:
        steps = suffix_automaton(np.frombuffer(text, np.uint8))
        table = np.full((len(steps), width), -1, np.int64)
        for state, known in enumerate(steps):
            for symbol, to in known.items():
                table[state, rank[symbol]] = to
        restart = np.where(table[0] >= 0, table[0], 0)
        table = np.where(table >= 0, (table + size) * width, -(restart + size) * width - 1)
        table[:, width - 1] = (np.arange(len(steps)) + size) * width
        tables.append(table.astype(np.int32))
        roots.append(size * width)
        size += len(steps)
    return np.concatenate(tables).ravel(), np.array(roots, np.int32), rank, width


def phrases(data: np.ndarray, offsets: np.ndarray, references: tuple[bytes, ...]) -> np.ndarray:
    """Number of phrases of every row (first axis) in every language."""
    table, roots, rank, _ = _parser(references)
    sizes = np.diff(offsets)
    segments = -(-sizes // SEGMENT)
    row = np.repeat(np.arange(len(sizes)), segments)
    begins = offsets[row] + SEGMENT * (np.arange(len(row)) - np.repeat(np.cumsum(segments) - segments, segments))
    ends = np.minimum(begins + SEGMENT, offsets[row + 1])
    text = rank[data].astype(np.int32)
    state = np.repeat(roots[:, None], len(row), axis=1)
    count = np.ones(state.shape, np.int32)
    padding = np.int32(rank[_PADDING])
    for step in range(int((ends - begins).max(initial=0))):
        at = begins + step
        symbol = np.where(at < ends, text[np.minimum(at, len(text) - 1)], padding)
        state = table[state + symbol]
        broken = state >> 31
        count -= broken
        state ^= broken  # undoes the mark of a new phrase
    return np.stack([np.bincount(row, own, len(sizes)) for own in count], axis=1) if len(row) else np.zeros((len(sizes), len(roots)))


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], references: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = batch["letters"].to_numpy(zero_copy_only=False)
        for first, end, data, offsets in slices(batch["text"]):
            text, rows = symbols(data, offsets)
            own = letters[first:end]
            guess, score = np.array([UNKNOWN] * (end - first), object), np.zeros(end - first)
            if references:
                entropy = phrases(text, rows, references) / np.maximum(np.diff(rows), 1)[:, None]
                best = entropy.argmin(1)
                ranked = np.sort(entropy, axis=1)
                second = ranked[:, 1] if len(references) > 1 else np.full(len(ranked), np.inf)
                sure = np.where(np.isinf(second), 1.0, second / np.maximum(ranked[:, 0] + np.where(np.isinf(second), 0, second), 1e-12))
                guess[own] = np.array(languages, object)[best[own]]
                score[own] = np.clip(sure[own], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, end - first).cast(pa.int64()), batch["held_out"].slice(first, end - first),
                 pa.array(guess, pa.string()), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])


def reference_texts(labelled: DataFrame) -> dict[str, bytes]:
    """The symbols of ``SAMPLE_ROWS`` whole texts of each language at most (columns doc_id, text, lang)."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ROWS))
    chosen = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .groupBy("lang", slot.alias("slot")).agg(F.min(F.struct(F.octet_length("text") > TEXT_BYTES, F.xxhash64("doc_id", F.lit(1)), "doc_id")).alias("least"))
              .select("least.doc_id"))
    ids = [row.doc_id for row in chosen.collect()]  # SAMPLE_ROWS for each language at most
    texts: dict[str, list[bytes]] = {}
    rows = (labelled.filter(F.col("doc_id").isin(ids) & F.col("lang").isNotNull())
            .groupBy("lang", "doc_id").agg(F.min(F.lower("text")).alias("text")).collect() if ids else [])
    for row in sorted(rows, key=lambda row: (row.lang, row.doc_id, row.text or "")):
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        texts.setdefault(row.lang, []).append(symbols(data, np.array([0, len(data)]))[0].tobytes())
    return {language: b"\0".join(parts) for language, parts in texts.items()}


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every text.

    Learns from the labels of documents outside fold 0 of ``FOLDS``.  Returns
    doc_id, held_out (fold 0), lang_pred and score, the runner-up's share of
    the entropies of the best two languages: 0.5 is a tie.
    """
    fold = blocks.fold_of(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), FOLDS)
    references = reference_texts(docs.filter(fold != 0).select("doc_id", "text", "lang"))
    languages = sorted(references)
    texts = docs.select("doc_id", F.lower("text").alias("text"), (fold == 0).alias("held_out"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(partial(_predict, languages=languages, references=tuple(references[x] for x in languages)), _PREDICTED)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document's whole text."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
