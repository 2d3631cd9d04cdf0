from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np

from brainframe import session
from brainframe.llm import lm_scoring


def sentences(count, seed):
    """Made-up texts in which each word follows from the one before."""
    rng = random.Random(seed)
    after = {w: random.Random(w).sample(range(40), 3) for w in range(40)}
    texts = []
    for _ in range(count):
        word, out = rng.randrange(40), []
        for _ in range(60):
            out.append(f"w{word}")
            word = rng.choice(after[word])
        texts.append(" ".join(out))
    return texts


def test_unseen_texts_score_better_than_their_words_shuffled(spark):
    table = spark.createDataFrame([(t,) for t in sentences(1500, 1)], "text string").repartition(4)
    parameters = lm_scoring.fit(table, rounds=3)
    unseen = sentences(50, 2)
    shuffled = [" ".join(random.Random(3).sample(t.split(), 60)) for t in unseen]

    def mean(texts):
        codes, _ = lm_scoring.encode(texts)
        return lm_scoring.log_probabilities(parameters, codes).reshape(-1, 60).mean(1)

    assert (mean(unseen) > mean(shuffled)).mean() >= 0.9


def test_every_word_is_learned(spark):
    words = [f"w{i}" for i in range(80)]
    # A word's vector moves only if the other word of its text is predicted.
    table = spark.createDataFrame([(f"{a} {b}",) for a, b in zip(words[::2], words[1::2], strict=True)], "text string")
    before = lm_scoring.new_parameters()
    after = lm_scoring.train_round(table, before, 0)
    codes, _ = lm_scoring.encode([" ".join(words)])
    assert (before[codes] != after[codes]).any(axis=1).all()


def test_gradients_lower_the_loss():
    codes, _ = lm_scoring.encode(sentences(200, 4))
    matrix = lm_scoring.new_parameters()
    before = lm_scoring.log_probabilities(matrix, codes).mean()
    lm_scoring.train(matrix, np.zeros_like(matrix), codes)
    assert lm_scoring.log_probabilities(matrix, codes).mean() > before + 1


def test_probabilities_sum_to_one():
    matrix = lm_scoring.new_parameters() * 5
    codes = np.array([lm_scoring.BLANK, lm_scoring.BLANK, 7, 0, 9, lm_scoring.BLANK, lm_scoring.BLANK])
    total = 0.0
    for code in range(lm_scoring.CODES):
        codes[3] = code
        total += np.exp(lm_scoring.log_probabilities(matrix, codes)[1])
    assert abs(total - 1) < 1e-3


def test_odd_rows(spark):
    texts = [None, "", " \n", "one", "one", "word " * 50_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    parameters = lm_scoring.fit(table, rounds=1)
    found = [tuple(r["s"]) for r in table.select(lm_scoring.score(table.text, parameters).alias("s")).collect()]
    assert [n for n, _ in found] == [0, 0, 0, 1, 1, 50_000]
    assert found[0][1] == 0 and found[3] == found[4] and found[5][1] < 0
    assert (lm_scoring.fit(table.limit(0)) == lm_scoring.new_parameters()).all()


def test_words_of_one_code_are_told_apart(spark):
    rng = random.Random(8)
    texts = [" ".join(f"Wörd{int(rng.paretovariate(0.3)) % 20_000}" for _ in range(50)) for _ in range(400)]
    texts += [texts[0], None, " \n", "one\x0btwo\u00a0Three"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").encode().lower().split() for t in texts]
    counts = Counter(w for own in words for w in own)
    code = {w: int(lm_scoring.encode([w.decode()])[0][lm_scoring.GAP]) for w in counts}
    totals = Counter()
    for w, n in counts.items():
        totals[code[w]] += n
    assert len(totals) < len(counts)
    found = {r["doc_id"]: r["word_share"] for r in lm_scoring.with_word_shares(table).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(words):
        assert found[i] is None if not own else np.isclose(found[i], np.mean([np.log(counts[w] / totals[code[w]]) for w in own]))


def plain_score(matrix, text, counts):
    """Every word of a text on its own, in plain arithmetic."""
    ends = np.cumsum(list(lm_scoring.PARTS.values()))
    words, places, bias, digits, first_bias, second_bias = (p.astype(float) for p in np.split(matrix, ends[:-1]))
    own = (text or "").encode().lower().split()
    codes = [lm_scoring.BLANK] * 2 + [crc32(w) % lm_scoring.CODES for w in own] + [lm_scoring.BLANK] * 2
    total = 0.0
    for i, word in enumerate(own):
        around = [codes[i], codes[i + 1], codes[i + 3], codes[i + 4]]
        hidden = np.tanh(sum(words[c] * p for c, p in zip(around, places, strict=True)) + bias[0])
        high, low = divmod(codes[i + 2], 64)
        first = np.exp(digits[:64] @ hidden + first_bias.ravel())
        second = np.exp(digits[64:] @ hidden + second_bias.reshape(64, 64)[high])
        same_code = sum(n for w, n in counts.items() if crc32(w) % lm_scoring.CODES == codes[i + 2])
        total += np.log(first[high] / first.sum()) + np.log(second[low] / second.sum()) + np.log(counts[word] / same_code)
    return len(own), total


def test_document_scores_equal_plain_arithmetic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON", 100)  # so that some words are common and some are not
    monkeypatch.setattr(lm_scoring, "PIECE_BYTES", 500)  # so that texts are read in several pieces
    texts = [*sentences(40, 6), None, "", " \t", "alone", "alone", "Größe x\u00a0y W1 w1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in lm_scoring.document_scores(spark, str(tmp_path)).collect()}
    counts = Counter(w for t in texts for w in (t or "").encode().lower().split())
    matrix = lm_scoring.fit(spark.read.parquet(str(tmp_path / "documents.parquet")))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n, total = plain_score(matrix, text, counts)
        assert found[i]["n_words"] == n and np.isclose(found[i]["log_likelihood"], total, rtol=1e-4)
        assert found[i]["mean_log_probability"] is None if not n else np.isclose(found[i]["mean_log_probability"], total / n, rtol=1e-4)


def test_each_task_scores_and_looks_up_in_one_python_process(spark, monkeypatch):
    plans = []

    def staged_copy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return session.staged_copy(df)

    monkeypatch.setattr(lm_scoring, "staged_copy", staged_copy)
    table = spark.createDataFrame(list(enumerate(sentences(20, 7))), "doc_id long, text string")
    scored = table.withColumn("s", lm_scoring.score(table.text, lm_scoring.new_parameters()))
    found = lm_scoring.with_word_shares(scored, keep=["doc_id", "s"])
    assert found.columns == ["doc_id", "s", "word_share"] and found.count() == 20
    # Both functions run in one step, and no later step runs them again.
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert [plan.count("ArrowEvalPython") for plan in plans] == [0, 1, 0]
