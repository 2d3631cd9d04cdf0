"""Scoring documents by masked pseudo-likelihood.

A small network predicts a word from the two words on either side of it. A document's
score is the sum of the log probabilities of all its words, each hidden in turn, so words
that fit their surroundings on both sides score well.

The network is trained on the whole corpus: in every round each task starts from the
shared parameters, hides each word of every document it holds in turn and learns to
predict it; then the tasks' parameters are averaged, row by row, weighted by how often
a row was used. Only that average, whose size does not depend on the corpus, reaches the
driver.

Words are hashed to codes of two digits, and the second digit is predicted given the
first, which keeps the cost per word at two small softmaxes. The words that share a code are
told apart by how often each occurs in the corpus: a word's probability is that of its code
times its share of the code's occurrences. The table of these shares grows with the
vocabulary; tasks are sent the common words, of which there can only be so many, and texts
are joined with the table for the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.llm.filter_audit import pieces
from brainframe.session import staged_copy
from brainframe.sources.tables import table_path

DIGIT = 64
CODES = DIGIT * DIGIT
BLANK = CODES  # stands before the first and after the last word
WIDTH = 32
OFFSETS = (-2, -1, 1, 2)
GAP = 2  # blanks between documents, as many as the window reaches
ROUNDS = 2
BATCH = 1024
COMMON = 1 << 20  # one in so many occurrences makes a word common
PIECE_BYTES = 4 << 20  # text held as words at once, but for longer single texts
RATE = 0.1
SEED = 5

# Rows of the parameter matrix: word vectors, one scale for each window place, a bias, the
# output vectors of both digits, the first digit's biases, the second's given the first.
PARTS = {"words": CODES + 1, "places": len(OFFSETS), "bias": 1, "digits": 2 * DIGIT,
         "first_bias": DIGIT // WIDTH, "second_bias": DIGIT * DIGIT // WIDTH}


def _views(matrix: np.ndarray) -> dict[str, np.ndarray]:
    """The named parts of a parameter matrix, as views."""
    ends = np.cumsum(list(PARTS.values()))
    parts = {name: matrix[end - rows:end] for (name, rows), end in zip(PARTS.items(), ends, strict=True)}
    return parts | {"first_bias": parts["first_bias"].reshape(-1), "second_bias": parts["second_bias"].reshape(DIGIT, DIGIT)}


def new_parameters(seed: int = SEED) -> np.ndarray:
    matrix = np.zeros((sum(PARTS.values()), WIDTH), np.float32)
    parts, rng = _views(matrix), np.random.default_rng(seed)
    for name in ("words", "digits"):
        parts[name][:] = rng.normal(0, 0.1, parts[name].shape)
    parts["places"][:] = 1
    return matrix


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of whole texts in a row, with blanks around each text, and each text's length."""
    blanks = np.full(GAP, BLANK, np.int64)
    parts, lengths = [blanks], []
    for text in texts:
        words = (text or "").encode().lower().split()
        parts += [np.fromiter(map(crc32, words), np.int64, len(words)) % CODES, blanks]
        lengths.append(len(words))
    return np.concatenate(parts), np.array(lengths, np.int64)


def _predict(parts: dict[str, np.ndarray], codes: np.ndarray, start: int, end: int):
    """The network's view of the words from ``start`` to ``end``, each hidden in turn.

    One column for each word: vectors (with those of ``GAP`` more words on either side), hidden
    layer, and the weights of both digits, of which their sums make probabilities.
    """
    vectors = np.ascontiguousarray(parts["words"][codes[start - GAP:end + GAP]].T)
    hidden = np.repeat(parts["bias"].T, end - start, axis=1)
    for offset, place in zip(OFFSETS, parts["places"], strict=True):
        hidden += vectors[:, GAP + offset:GAP + offset + end - start] * place[:, None]
    np.tanh(hidden, out=hidden)
    digits = (parts["digits"] @ hidden).reshape(2, DIGIT, -1)
    digits[0] += parts["first_bias"][:, None]
    digits[1] += parts["second_bias"][codes[start:end] // DIGIT % DIGIT].T
    digits -= digits.max(axis=1, keepdims=True)
    np.exp(digits, out=digits)
    return vectors, hidden, digits, digits.sum(axis=1)


def log_probabilities(matrix: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Log probability of each word from the words around it; blanks have none."""
    parts, out = _views(matrix), np.empty(len(codes))
    for start in range(GAP, len(codes) - GAP, BATCH):
        end = min(start + BATCH, len(codes) - GAP)
        _, _, digits, sums = _predict(parts, codes, start, end)
        high, low = np.divmod(codes[start:end] % CODES, DIGIT)
        column = np.arange(end - start)
        out[start:end] = np.log(digits[0, high, column] / sums[0] + 1e-30) + np.log(digits[1, low, column] / sums[1] + 1e-30)
    return out[codes != BLANK]


def train(matrix: np.ndarray, squares: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One pass over all words, in place; returns how often each row was used.

    ``squares`` holds the summed squared gradients, by which steps shrink.
    """
    parts, used = _views(matrix), np.zeros(len(matrix))
    slope = np.empty_like(matrix[CODES + 1:])
    for start in range(GAP, len(codes) - GAP, BATCH):
        end = min(start + BATCH, len(codes) - GAP)
        vectors, hidden, digits, sums = _predict(parts, codes, start, end)
        # Blanks are seen but not predicted.
        share = (codes[start:end] != BLANK) / np.float32(end - start)
        digits *= (share / sums)[:, None].astype(np.float32)
        column, (high, low) = np.arange(end - start), np.divmod(codes[start:end] % CODES, DIGIT)
        digits[0, high, column] -= share
        digits[1, low, column] -= share
        onehot = np.zeros((DIGIT, end - start), np.float32)
        onehot[high, column] = 1
        both = digits.reshape(2 * DIGIT, -1)
        back = (parts["digits"].T @ both) * (1 - hidden * hidden)
        moved, places = np.zeros_like(vectors), []
        for offset, place in zip(OFFSETS, parts["places"], strict=True):
            seen = slice(GAP + offset, GAP + offset + end - start)
            places.append(np.einsum("dn,dn->d", vectors[:, seen], back))
            moved[:, seen] += back * place[:, None]
        # All parts but the word vectors, in the order of their rows.
        np.concatenate([places, back.sum(axis=1)[None], both @ hidden.T, digits[0].sum(axis=1).reshape(-1, WIDTH),
                        (onehot @ digits[1].T).reshape(-1, WIDTH)], out=slope)
        around = codes[start - GAP:end + GAP]
        order = np.argsort(around.astype(np.int16), kind="stable")
        starts = np.nonzero(np.diff(around[order], prepend=-1))[0]
        rows = around[order[starts]]
        # Only the vectors of words at these positions move.
        for of, change in ((slice(CODES + 1, None), slope), (rows, np.add.reduceat(moved.T[order], starts, axis=0))):
            total = squares[of] + change * change
            squares[of] = total
            matrix[of] -= RATE * change / np.sqrt(total + 1e-8)
        used[CODES + 1:] += np.count_nonzero(share)
        used[rows] += np.diff(starts, append=len(order))
    return used


def train_round(documents: DataFrame, matrix: np.ndarray, turn: int, text_column: str = "text") -> np.ndarray:
    """The average of the parameters that all tasks learn from their documents."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, used = matrix.copy(), np.zeros_like(matrix), np.zeros(len(matrix))
        rng = np.random.default_rng(SEED + turn)
        for piece in (p for batch in batches for p in pieces(batch, "text", PIECE_BYTES)):
            texts = piece["text"].to_pylist()
            used += train(own, squares, encode([texts[i] for i in rng.permutation(len(texts))])[0])
        row = np.nonzero(used)[0]
        values = own[row] * used[row, None]
        yield pa.record_batch({"row": row, "used": used[row]} | {f"v{i}": values[:, i] for i in range(WIDTH)})

    columns = ["used", *(f"v{i}" for i in range(WIDTH))]
    learned = _texts(documents, text_column).mapInArrow(learn, ", ".join(["row long", *(f"{c} double" for c in columns)]))
    table = learned.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    matrix = matrix.copy()
    matrix[table["row"]] = (table[columns[1:]].to_numpy() / table[["used"]].to_numpy()).astype(np.float32)
    return matrix


def fit(documents: DataFrame, text_column: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Parameters of a network trained on all texts of a table."""
    matrix = new_parameters()
    for turn in range(rounds):
        matrix = train_round(documents, matrix, turn, text_column)
    return matrix


def score(text: Column, matrix: np.ndarray) -> Column:
    """``(n_words, log_likelihood)`` of a text column; 0 and 0 for a text without words or null."""
    @F.arrow_udf("n_words long, log_likelihood double")
    def scores(texts: pa.Array) -> pa.Array:
        def of_piece(some: pa.Array) -> pa.Array:
            codes, lengths = encode(some.to_pylist())
            own = np.repeat(np.arange(len(lengths)), lengths)
            total = np.bincount(own, log_probabilities(matrix, codes), len(lengths))
            return pa.StructArray.from_arrays([pa.array(lengths), pa.array(total, pa.float64())], names=["n_words", "log_likelihood"])

        found = [of_piece(p["text"]) for p in pieces(pa.record_batch({"text": texts}), "text", PIECE_BYTES)]
        return pa.chunked_array(found, pa.struct({"n_words": pa.int64(), "log_likelihood": pa.float64()})).combine_chunks()

    return scores(F.coalesce(text, F.lit("")))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of texts, cut and lowered as in ``encode``, and the place of each word's text."""
    cut = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    place = np.repeat(np.arange(len(texts)), cut.value_lengths().to_numpy())
    # White space at either end of a text leaves an empty word there.
    filled = pc.not_equal(cut.flatten(), "")
    return cut.flatten().filter(filled), place[filled.to_numpy(zero_copy_only=False)]


def _texts(documents: DataFrame, text_column: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``(word, count, code)`` for every word of a table's texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "text", PIECE_BYTES)):
            found = _words(piece["text"])[0].value_counts()
            yield pa.record_batch({"word": found.field(0), "n": found.field(1)})

    return _texts(documents, text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("count")).withColumn("code", F.crc32(F.col("word").cast("binary")) % CODES)


def with_word_shares(documents: DataFrame, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``word_share``: the mean log share that a text's words have in the occurrences of their codes.

    Shares are counted over all rows of ``documents``; null for a text without words. Words
    that make up at least one in ``COMMON`` of all occurrences, so at most that many, are sent to
    every task; only the others are shuffled with their texts. ``keep`` names the columns of
    ``documents`` to return, all by default. They are stored once with what was looked up, so
    that each text is read and sent to Python once; leave out the texts if they aren't needed.
    """
    counts, _ = staged_copy(word_counts(documents, text_column))
    codes = counts.groupBy("code").agg(F.sum("count").alias("total"))
    shares = counts.join(F.broadcast(codes), "code").select(
        "word", "count", F.log(F.col("count") / F.col("total")).alias("share"))
    least = (counts.agg(F.sum("count")).first()[0] or 0) / COMMON
    common = shares.where(F.col("count") >= least).select("word", "share").toArrow()
    known, known_shares = common["word"].combine_chunks(), common["share"].to_numpy()

    def look_up_piece(texts: pa.Array) -> pa.Array:
        words, place = _words(texts)
        coded = words.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=known).fill_null(-1).to_numpy()[coded.indices.to_numpy()]
        rare = found < 0
        total = np.bincount(place[~rare], known_shares[found[~rare]], len(texts))
        starts = np.searchsorted(place[rare], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(place, minlength=len(texts))), pa.array(total, pa.float64()),
             pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words.filter(pa.array(rare)))],
            names=["n", "known", "rare"])

    @F.arrow_udf("struct<n long, known double, rare array<string>>")
    def look_up(texts: pa.Array) -> pa.Array:
        found = [look_up_piece(p["text"]) for p in pieces(pa.record_batch({"text": texts}), "text", PIECE_BYTES)]
        return pa.chunked_array(found, pa.struct(
            {"n": pa.int64(), "known": pa.float64(), "rare": pa.list_(pa.string())})).combine_chunks()

    # Equal texts have equal means, so rows are told apart by their text alone.
    key = F.struct(F.xxhash64(text_column).alias("hash"), F.length(text_column).alias("length"))
    looked_up, _ = staged_copy(documents.select(
        *(documents.columns if keep is None else keep), key.alias("_key"),
        look_up(F.coalesce(F.col(text_column), F.lit(""))).alias("_words")))
    # Each copy of a text brings all of its rare words, so their mean is that of one copy.
    rare = looked_up.select("_key", F.size("_words.rare").alias("n"), F.explode("_words.rare").alias("word")).join(
        shares.select("word", "share"), "word").groupBy("_key").agg((F.avg("share") * F.first("n")).alias("_rare"))
    return looked_up.join(rare, "_key", "left").withColumn("word_share", F.expr(
        "(_words.known + coalesce(_rare, 0)) / nullif(_words.n, 0)")).drop("_key", "_words", "_rare")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document, in all and for each word (null without words)."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    documents = documents.select("doc_id", "text")
    scored = with_word_shares(documents.withColumn("s", score(F.col("text"), fit(documents))), keep=["doc_id", "s"])
    total = F.col("s.log_likelihood") + F.coalesce(F.col("s.n_words") * F.col("word_share"), F.lit(0.0))
    return scored.select("doc_id", "s.n_words", total.alias("log_likelihood")).withColumn(
        "mean_log_probability", F.expr("log_likelihood / nullif(n_words, 0)"))
