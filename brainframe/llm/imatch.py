"""Document fingerprints from the terms that tell documents apart.

Very common terms say nothing about a document and very rare ones change with every edit,
so only terms within a band of inverse document frequency count. They make up a lexicon;
a fingerprint holds, for several random subsets of the lexicon, a hash of the document's
sorted distinct terms in the subset. An edit changes the hashes of the subsets it touches
and leaves the others alone, so the share of equal hashes tells how alike two texts are.

Long documents hold many lexicon terms. So that a subset holds only a few of a document's
terms whatever its length, subsets come in levels, each drawing on half the lexicon of
the level below; a fingerprint uses two neighbouring levels that suit its document.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brainframe.session import written_copy
from brainframe.sources.tables import table_path

MIN_IDF, MAX_IDF = math.log(5), math.log(200)  # terms of one document in 200 up to one in 5
SUBSETS = 16
TERMS_PER_LEVEL = 24  # lexicon terms of a document above which the next level is used
RUN_ROWS = 4096  # neighbouring documents that are brought together
TERM_BREAKS = r"[\s\p{Punct}]+"


def terms(text: Column) -> Column:
    """Hashes of a text's lower-case terms, repeats included; none for null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), TERM_BREAKS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def lexicon(documents: DataFrame, text_column: str = "text", min_idf: float = MIN_IDF,
            max_idf: float = MAX_IDF) -> list[int]:
    """Hashes of all terms of all documents that lie within the band.

    Each is in a least share of the documents, so their number does not grow with the count
    of documents: it is at most ``exp(max_idf)`` times the mean count of distinct terms in one.
    """
    count = documents.count()
    found = documents.select(F.explode(F.array_distinct(terms(F.col(text_column)))).alias("term"))
    idf = F.log(F.lit(float(count)) / F.count(F.lit(1)))
    band = found.groupBy("term").agg(idf.alias("idf")).where(F.col("idf").between(min_idf, max_idf))
    return sorted(row["term"] for row in band.select("term").collect())


def _within(found: Column, words: list[int]) -> Column:
    """The distinct terms that are among ``words``, each looked up in a small part of them."""
    parts: list[list[int]] = [[] for _ in range(max(1, len(words)))]
    for word in words:
        parts[word % len(parts)].append(word)
    # One constant; a list of literals would be thousands of plan nodes.
    table = F.from_json(F.lit(json.dumps(parts)), "array<array<long>>")
    return F.filter(F.array_distinct(found), lambda t: F.array_contains(
        F.get(table, F.pmod(t, F.lit(len(parts))).cast("int")), t))


def signature(text: Column, words: list[int]) -> Column:
    """``(level, hashes)`` of a text: subset hashes of its level and of the next one.

    A subset without terms has hash 0. A text without lexicon terms uses all its terms.
    """
    own = terms(text)
    known = _within(own, words) if words else own
    used = F.when(F.size(known) > 0, known).otherwise(F.array_distinct(own))
    levelled = F.transform(F.array(used), lambda t: F.struct(t.alias("t"), F.greatest(F.lit(0), F.ceil(
        F.log2(F.greatest(F.size(t), F.lit(1)) / F.lit(float(TERMS_PER_LEVEL))))).cast("int").alias("level")))

    def subset_hash(found: Column, number: Column) -> Column:
        inside = F.filter(found, lambda t: F.pmod(t, F.lit(SUBSETS)) == number)
        # 16 bits, never 0 for a subset with terms.
        return F.when(F.size(inside) > 0, F.pmod(F.xxhash64(F.sort_array(inside)), F.lit(65535)) + 1).otherwise(0)

    def of_level(found: Column, level: Column) -> Column:
        drawn = F.filter(found, lambda t: F.pmod(F.xxhash64(t), F.pow(F.lit(2.0), level).cast("long")) == 0)
        # The drawn terms are bound once and read by every subset.
        return F.flatten(F.transform(F.array(drawn), lambda d: F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: subset_hash(d, k).cast("int"))))

    return F.element_at(F.transform(levelled, lambda s: F.struct(
        s.level.alias("level"), F.concat(of_level(s.t, s.level), of_level(s.t, s.level + 1)).alias("hashes"))), 1)


def fingerprint(signed: Column) -> Column:
    """A signature as text: two hexadecimal digits for the level, four for each subset."""
    return F.concat(F.lpad(F.hex(signed.level), 2, "0"), F.array_join(F.transform(
        signed.hashes, lambda h: F.lpad(F.hex(h), 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subset hashes among the subsets in which either text has terms, 0 to 1.

    Compared at the higher of both levels; 0 if the levels are further apart than one, and 1
    for two texts without terms.
    """
    level = F.greatest(a.level, b.level)

    def at_level(signed: Column) -> Column:
        return F.slice(signed.hashes, F.lit(1) + (level - signed.level) * SUBSETS, F.lit(SUBSETS))

    pairs = F.filter(F.arrays_zip(at_level(a).alias("x"), at_level(b).alias("y")), lambda p: (p.x + p.y) > 0)
    equal = F.size(F.filter(pairs, lambda p: p.x == p.y))
    return F.when(F.abs(a.level - b.level) > 1, 0.0).when(a == b, 1.0).when(F.size(pairs) == 0, 0.0).otherwise(
        equal / F.size(pairs))


def with_next(documents: DataFrame, columns: list[str], id_column: str = "doc_id", text_column: str = "text",
              run_rows: int = RUN_ROWS) -> DataFrame:
    """``documents`` with ``next_<column>`` of the row that follows in descending order of the id.

    The first row follows the last. Null ids come last, rows with equal ids go by the hash
    of the text. Ids are cut into ranges of about ``run_rows`` rows each, which works best
    if they are spread evenly; the first row of each range is also sent to the range before.
    """
    low, high, count = documents.agg(F.min(id_column), F.max(id_column), F.count(F.lit(1))).first()
    runs = max(1, -(-count // run_rows))
    width = ((high or 0) - (low or 0)) // runs + 1
    place = F.coalesce(F.floor((F.lit(high or 0) - F.col(id_column)) / F.lit(width)), F.lit(runs)).cast("long")
    order = [F.col(id_column).isNull(), -F.col(id_column), F.xxhash64(text_column)]
    rows = documents.withColumn("_run", place).withColumn(
        "_order", F.struct(*(c.alias(f"o{i}") for i, c in enumerate(order))))
    heads = written_copy(rows.groupBy("_run").agg(F.min("_order").alias("_head")))
    # One row for each range: ordering them in one task is fine.
    ranges = Window.orderBy("_run")
    last = Window.partitionBy()
    heads = heads.select(F.col("_run").alias("_r"), "_head", F.coalesce(
        F.lag("_run").over(ranges), F.max("_run").over(last)).alias("_before"))
    marked = rows.join(heads, (F.col("_run") == F.col("_r")) & (F.col("_order") == F.col("_head")), "left")
    copies = F.array(F.struct(F.col("_run").alias("run"), F.lit(False).alias("copy")),
                     F.struct(F.col("_before").alias("run"), F.lit(True).alias("copy")))
    sent = marked.withColumn("_to", F.explode(F.filter(copies, lambda c: c.run.isNotNull())))
    follow = Window.partitionBy("_to.run").orderBy("_to.copy", "_order")
    new = {f"next_{c}": F.lead(c).over(follow) for c in columns}
    return sent.withColumns(new).where("not _to.copy").select(*documents.columns, *new)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far fingerprints survive an edit: each document against a copy with a new ending.

    The copy's last third is replaced by the beginning of the next document (in descending
    order of ids). ``near_edited`` is the likeness to the copy, ``near_next`` to the next
    document itself.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = lexicon(documents)
    signed = documents.withColumn("own", signature(F.col("text"), words))
    paired = with_next(signed, ["text", "own"]).withColumn("n_chars", F.length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced),
                      F.substring("next_text", F.lit(1), replaced))
    paired = paired.select("doc_id", "n_chars", "own", "next_own", edited.alias("edited"))
    both = paired.select("doc_id", "n_chars", "own", "next_own", F.sha2("edited", 256).alias("edited_sha256"),
                         signature(F.col("edited"), words).alias("changed"))
    return both.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                       fingerprint(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next_own")).alias("near_next"))
