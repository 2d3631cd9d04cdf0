from __future__ import annotations

import random

from pyspark.sql import functions as F

from brainframe.llm import imatch


def corpus():
    rng = random.Random(6)
    words = [f"word{i}" for i in range(3000)]
    return [" ".join(w.capitalize() for w in rng.choices(words, k=rng.choice([20, 200, 2000]))) for _ in range(200)]


def test_likeness_follows_the_edit(spark):
    texts = corpus()
    table = spark.createDataFrame([(i, t, " ".join(t.split()[:-2]) + " entirely new ending", texts[i - 1])
                                   for i, t in enumerate(texts)], "doc_id long, text string, edited string, other string")
    words = imatch.lexicon(table, min_idf=0.5, max_idf=6)
    signed = table.select(*(imatch.signature(F.col(c), words).alias(c) for c in ("text", "edited", "other")))
    found = signed.select(imatch.likeness(F.col("text"), F.col("edited")).alias("edited"),
                          imatch.likeness(F.col("text"), F.col("other")).alias("other"),
                          imatch.likeness(F.col("text"), F.col("text")).alias("same")).toPandas()
    assert (found["same"] == 1).all()
    assert found["edited"].mean() > 0.8
    assert found["other"].mean() < 0.1


def test_lexicon_is_the_band(spark):
    rows = [("all " + ("half " if i % 2 else "") + ("tenth, Tenth " if i % 10 == 0 else "") + f"only{i}",) for i in range(100)]
    table = spark.createDataFrame([*rows, (None,)], "text string")
    hashes = spark.range(1).select(F.array(F.xxhash64(F.lit("half")), F.xxhash64(F.lit("tenth")))).first()[0]
    assert imatch.lexicon(table, min_idf=0.5, max_idf=3) == sorted(hashes)


def test_large_lexicon_is_whole(spark):
    texts = [" ".join(f"word{i}" for i in range(6000) if (i - n) % 60 < 2) for n in range(60)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    words = imatch.lexicon(table, min_idf=1, max_idf=5)
    assert len(words) == 6000
    other = F.concat("text", F.lit(" unknown terms"))
    assert table.where(imatch.signature(F.col("text"), words) != imatch.signature(other, words)).count() == 0
    assert table.where(F.size(imatch._within(imatch.terms(other), words)) != 200).count() == 0


def test_next_row(spark):
    ids = [*range(0, 60, 2), 7, 7, None, 1_000_000]
    table = spark.createDataFrame([(i, f"t{n}", n) for n, i in enumerate(ids)], "doc_id long, text string, n int")
    for run_rows in (1000, 5):
        found = imatch.with_next(table, ["n"], run_rows=run_rows).collect()
        follows = {r["n"]: r["next_n"] for r in found}
        seen, at = [], ids.index(1_000_000)
        for _ in ids:
            seen.append(at)
            at = follows[at]
        assert at == ids.index(1_000_000) and len(set(seen)) == len(ids)
        order = [ids[n] for n in seen]
        assert order == sorted([i for i in ids if i is not None], reverse=True) + [None]


def test_odd_rows(spark):
    texts = [None, "", "...", "one", "one", "One!", "word " * 50_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = [r["f"] for r in table.select(imatch.fingerprint(imatch.signature(table.text, [])).alias("f")).collect()]
    assert found[0] == found[1] == found[2] and found[3] == found[4] == found[5] and len(set(found)) == 3
    assert imatch.lexicon(table.limit(0)) == []
    assert imatch.with_next(table.limit(0), ["text"]).count() == 0
    assert imatch.with_next(table.limit(1), ["text"]).collect()[0]["next_text"] == texts[0]
