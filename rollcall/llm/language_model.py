"""Language-model scores of documents by deleted interpolation.

The model mixes three estimates of a token: its share after the previous token
(a pair count over the count of its context), its share of all tokens, and a
uniform share.  How far a pair count can be trusted depends on how often its
context was seen, so contexts fall into buckets by the power of two of their
count and each bucket has its own mixture weights.  The weights are learned by
expectation-maximisation on held-out counts: a part of the training documents
is deleted from the counts, and the weights maximise the likelihood of that
part.  The scores then use the counts of all training documents.

Tokens are the words of the text in lower case (A to Z), then one end mark,
which also precedes the first word.  All counts cover the whole corpus.  They
are exchanged between blocks of documents (see ``blocks``), so the work and
the shuffled data grow with the corpus and a frequent word is no burden.

Defined results: a null or empty text is one end mark.  Repeated rows are
scored each and counted each.  A null doc_id has the fold of an empty id.
Without training documents only the uniform share is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import blocks
from rollcall.llm.textbytes import mix, slices, word_hashes

FOLDS = 10
HELD_OUT_FOLD = 0
WEIGHTS_FOLD = 1
CONTEXT_BUCKETS = 48
ROUNDS = 60
END = np.uint64(0x5851F42D4C957F2D)
NOT_COUNTED, COUNTED, DELETED = 0, 1, 2
_ROLE = np.uint64(3)
_PAIR = np.uint64(4)
_KEY = ~np.uint64(7)

SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")
_CELLS = "context int, pair int, word int, tokens long, pair_share double, word_count double, types long, counted long, deleted long"


def _roles(table: pa.Table) -> np.ndarray:
    fold = table["fold"].to_numpy()
    return np.where(fold == HELD_OUT_FOLD, NOT_COUNTED, np.where(fold == WEIGHTS_FOLD, DELETED, COUNTED))


def _tokens(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of documents: first and end row, tokens with end marks, and each document's first token."""
    for first, end, data, offsets in slices(table["text"]):
        hashes, rows = word_hashes(data, offsets)
        begins = rows + np.arange(len(rows))
        tokens = np.full(begins[-1], END)
        places = np.ones(len(tokens), bool)
        places[begins[1:] - 1] = False
        tokens[places] = hashes
        yield first, end, tokens & _KEY, begins


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; the first follows an end mark."""
    before = np.concatenate([[END & _KEY], tokens[:-1]]).astype(np.uint64)
    return mix(before * np.uint64(0xD1342543DE82EF95) + tokens) & _KEY | _PAIR


def _keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct words and pairs in order, with their counted and deleted occurrences."""
    roles, parts = _roles(table), []
    for first, end, tokens, begins in _tokens(table):
        role = np.repeat(roles[first:end], np.diff(begins)).astype(np.uint64)
        parts += [tokens | role, _pairs(tokens) | role]
    keys = np.concatenate(parts)
    parts.clear()  # one array of all tokens at a time is large enough
    keys.sort()
    role = (keys & _ROLE).astype(np.uint8)
    keys &= ~_ROLE
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return (keys[begins], *(np.add.reduceat(role == which, begins, dtype=np.uint32) for which in (COUNTED, DELETED)))


def _answer(columns):
    """Corpus-wide counts; ``owner`` marks one entry of each key, so that sums over owners count keys."""
    keys, counted, deleted = columns
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    owner = np.zeros(len(keys), bool)
    owner[first] = True
    return [*(np.bincount(inverse, x, len(first)).astype(np.int64)[inverse] for x in (counted, deleted)), owner]


class _Counts:
    def __init__(self, table: pa.Table, answers: pa.Table):
        self.keys, self.own_counted, self.own_deleted = _keys(table)
        self.counted, self.deleted, self.owner = blocks.answers_in_order(answers, ["i8", "i8", "?"])

    def places(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words and the pairs of a token sequence stand among the keys."""
        return np.searchsorted(self.keys, tokens), np.searchsorted(self.keys, _pairs(tokens))


def _context(word_counts: np.ndarray, end_count: int) -> np.ndarray:
    """Count of each token's context: the token before it, at first an end mark."""
    return np.concatenate([[end_count], word_counts[:-1]])


def _context_bucket(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, 0)


def _held_out_cells(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Held-out tokens of a block, counted by context bucket and by their two estimates on a fine log scale."""
    names = [field.split()[0] for field in _CELLS.split(", ")]
    if table.num_rows == 0:
        return pa.table({name: pa.array([], pa.float64()) for name in names}).cast(_CELLS_ARROW)
    counts = _Counts(table, answers)
    is_word = (counts.keys & _PAIR) == 0
    types = int(np.count_nonzero(is_word & counts.owner & (counts.counted + counts.deleted > 0)))
    totals = [-1, 0, 0, 0, 0, 0, types, counts.own_counted[is_word].sum(), counts.own_deleted[is_word].sum()]
    cells = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    for _, _, tokens, begins in _tokens(table.filter(pa.array(_roles(table) == DELETED))):
        word, pair = counts.places(tokens)
        seen = counts.counted[word]
        context = _context(seen, counts.counted[np.searchsorted(counts.keys, END & _KEY)])
        cells.append((_context_bucket(context), counts.counted[pair] / np.maximum(context, 1), seen.astype(float)))
    context, share, seen = (np.concatenate(column) for column in zip(*cells))
    scale = [np.where(x > 0, np.round(8 * np.log2(np.where(x > 0, x, 1))), 9999).astype(np.int64) for x in (share, seen)]
    cell, first, inverse = np.unique((context * 20000 + scale[0] + 5000) * 20000 + scale[1] + 5000,
                                     return_index=True, return_inverse=True)
    sums = [np.bincount(inverse, x, len(cell)) for x in (np.ones(len(share)), share, seen)]
    rows = [context[first], scale[0][first], scale[1][first], sums[0], sums[1], sums[2], *[np.zeros(len(cell))] * 3]
    return pa.Table.from_arrays([pa.array(np.append(row, total)).cast(field.type) for row, total, field in zip(rows, totals, _CELLS_ARROW)],
                                schema=_CELLS_ARROW)


_CELLS_ARROW = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}[kind])
                          for name, kind in (field.split() for field in _CELLS.split(", "))])


def _learn(cells: pa.Table) -> pa.Table:
    """Mixture weights of every context bucket, by expectation-maximisation."""
    column = {name: cells[name].to_numpy() for name in cells.column_names}
    total = {name: int(column[name].sum()) for name in ("types", "counted", "deleted")}
    tokens = np.maximum(column["tokens"], 1)
    estimates = np.stack([column["pair_share"] / tokens,
                          column["word_count"] / tokens / max(total["counted"], 1),
                          np.full(len(tokens), 1 / (total["types"] + 1))])
    overall = _mixture(estimates, column["tokens"], np.full(3, 1 / 3), 0)
    weights = []
    for context in range(CONTEXT_BUCKETS):
        own = column["context"] == context
        # A little of the overall mixture steadies buckets with few held-out tokens.
        weights.append(_mixture(estimates[:, own], column["tokens"][own], overall, 10))
    return pa.table({"weights": pa.array([np.concatenate(weights).tolist()], pa.list_(pa.float64())),
                     "types": pa.array([total["types"]]), "tokens": pa.array([total["counted"] + total["deleted"]])})


def _mixture(estimates: np.ndarray, tokens: np.ndarray, prior: np.ndarray, strength: float) -> np.ndarray:
    weights = prior.copy()
    for _ in range(ROUNDS if tokens.sum() else 0):
        shares = weights[:, None] * estimates
        expected = (shares / shares.sum(0) * tokens).sum(1) + strength * prior
        weights = expected / expected.sum()
    return np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum()


def _scores(table: pa.Table, answers: pa.Table) -> pa.Table:
    names = [field.split()[0] for field in SCORES.split(", ")]
    out = {name: [] for name in names[2:]}
    if table.num_rows:
        counts, model = _Counts(table, answers), answers["model"][0].as_py()
        count = counts.counted + counts.deleted
        types, total = model["types"], model["tokens"]
        weights = np.reshape(model["weights"], (CONTEXT_BUCKETS, 3))
        for _, _, tokens, begins in _tokens(table):
            word, pair = counts.places(tokens)
            seen = count[word]
            context = _context(seen, count[np.searchsorted(counts.keys, END & _KEY)])
            mixed = weights[np.minimum(_context_bucket(context), CONTEXT_BUCKETS - 1)]
            share = (mixed[:, 0] * count[pair] / np.maximum(context, 1)
                     + mixed[:, 1] * seen / max(total, 1) + mixed[:, 2] / (types + 1))
            base = np.log10((seen + 0.1) / (total + 0.1 * (types + 1)))
            out["n_tokens"].append(np.diff(begins))
            for name, values in (("n_known", (seen > 0).astype(np.int64)), ("base_score", base), ("score", np.log10(share))):
                out[name].append(np.add.reduceat(values, begins[:-1]))
            out["train_tokens"].append(np.full(len(begins) - 1, total))
    held_out = pa.array(table["fold"].to_numpy() == HELD_OUT_FOLD, pa.bool_())
    rest = [pa.array(np.concatenate(out[name]) if out[name] else [], pa.float64() if "score" in name else pa.int64()) for name in names[2:]]
    return pa.Table.from_arrays([table["doc_id"].cast(pa.int64()), held_out, *rest], names=names)


def score_documents(docs: DataFrame) -> DataFrame:
    """Base-10 log probability of every text under a model of the training documents.

    Documents in fold ``HELD_OUT_FOLD`` of ``FOLDS`` are scored but not learned
    from.  ``base_score`` is that of single words with add-0.1 smoothing.
    """
    fold = blocks.fold_of(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), FOLDS)
    texts, count = blocks.in_blocks(docs.select("doc_id", "text", fold.alias("fold")))

    def emit(table: pa.Table):
        keys, counted, deleted = _keys(table)
        return blocks.bucket_of(keys, count), [keys, counted, deleted]

    answers = blocks.answered(blocks.ask(texts, emit), ["u8", "u4", "u4"], _answer).repartition("block")
    cells = (texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_held_out_cells, _CELLS)
             .groupBy("context", "pair", "word")
             .agg(*(F.sum(name).alias(name) for name in ("tokens", "pair_share", "word_count", "types", "counted", "deleted"))))
    model = cells.groupBy().applyInArrow(_learn, "weights array<double>, types long, tokens long")
    with_model = answers.withColumn("model", model.select(F.struct("weights", "types", "tokens")).scalar())
    return texts.groupBy("block").cogroup(with_model.groupBy("block")).applyInArrow(_scores, SCORES)


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's whole text."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
