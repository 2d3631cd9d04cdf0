"""Licences stated in texts, by the Dice coefficient over word bigrams.

A text is cut into lines and sentences. Every run of neighbouring ones (so every sentence,
line and paragraph, several paragraphs, and the text as a whole) is reduced to its lower-case
words and compared with the licence texts as a set of neighbouring word pairs. Two sets can
only be alike if their sizes are, so a template is compared only with runs within its size
bounds, and only in texts that hold enough of its word pairs. For the same reason a text that
matches a template must hold at least one of any large enough choice of the template's word
pairs; texts without any are passed over before they are cut.

Licence texts share whole passages, so runs that match different templates can overlap. Of
those, the one that explains most of the text counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.llm.license_templates import LICENSE_TEXTS
from brainframe.sources.tables import table_path

LEAST = 0.8
WORD_BREAKS = r"[^\p{L}\p{N}]+"
# Behind a line's end, and between a sentence and the space that follows it.
UNIT_BREAK = r"(?<=\n)|(?<=[.!?;:])(?=[^\S\n])"
TEMPLATE = "array<struct<license string, n int, low int, high int, pairs array<long>>>"
STATE = ("struct<runs array<struct<first int, pairs array<long>>>, "
         "found array<struct<score double, similarity double, license string, first int, last int>>>")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_BREAKS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return _bound(words, lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.size(w)),
        lambda a, b: F.xxhash64(a, b)))


def word_pairs(text: Column) -> Column:
    """Hashes of the neighbouring word pairs of a text, repeats included."""
    return _pairs(_words(text))


def _numbers(values: list[int]) -> Column:
    """A constant array, without a plan node for each value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _units(pieces: Column) -> Column:
    """The pieces that hold words: their place, word pairs, and those with the last word before them."""
    worded = F.filter(F.transform(pieces, lambda p, i: F.struct(i.alias("place"), _words(p).alias("words"))),
                      lambda u: F.size(u["words"]) > 0)
    return _bound(worded, lambda all_units: F.transform(all_units, lambda u, i: F.struct(
        u["place"].alias("place"), F.array_distinct(_pairs(u["words"])).alias("own"),
        F.array_distinct(_pairs(F.when(i == 0, u["words"]).otherwise(F.concat(
            F.slice(F.get(all_units, i - 1)["words"], -1, 1), u["words"])))).alias("joined"))))


def _matches(units: Column, template: Column, least: float) -> Column:
    """All runs of units that are alike enough to a template.

    While units are read in order, the runs that end at the present one are kept with their
    sets of word pairs, each of which holds the next one's. A run with no more pairs than the
    next is the same set in more text, so it is dropped, as are runs that have grown too large.
    """
    def measured(run: Column, last: Column) -> Column:
        total = F.size(run["pairs"]) + template["n"]
        return _bound(F.size(F.array_intersect(run["pairs"], template["pairs"])), lambda common: F.struct(
            (2 * common - total / 2).alias("score"), (2 * common / total).alias("similarity"),
            template["license"].alias("license"), run["first"].alias("first"), last.alias("last")))

    def read(state: Column, unit: Column) -> Column:
        grown = F.concat(
            F.transform(state["runs"], lambda r: F.struct(
                r["first"].alias("first"), F.array_union(r["pairs"], unit["joined"]).alias("pairs"))),
            F.array(F.struct(unit["place"].alias("first"), unit["own"].alias("pairs"))))
        runs = _bound(grown, lambda g: F.filter(g, lambda r, i: (F.size(r["pairs"]) <= template["high"]) & (
            (i == F.size(g) - 1) | (F.size(F.get(g, i + 1)["pairs"]) < F.size(r["pairs"])))))
        return _bound(runs, lambda g: F.struct(g.alias("runs"), F.concat(state["found"], F.filter(
            F.transform(F.filter(g, lambda r: F.size(r["pairs"]) >= template["low"]), lambda r: measured(r, unit["place"])),
            lambda m: m["similarity"] >= least)).alias("found")).cast(STATE))

    start = F.struct(F.array().alias("runs"), F.array().alias("found")).cast(STATE)
    return F.aggregate(units, start, read, lambda state: state["found"])


def _apart(matches: Column) -> Column:
    """The matches with the highest scores that do not overlap."""
    none = F.slice(matches, 1, 0)
    return F.aggregate(F.sort_array(matches, asc=False), none, lambda chosen, m: F.when(
        F.exists(chosen, lambda c: (c["first"] <= m["last"]) & (m["first"] <= c["last"])), chosen).otherwise(
            F.concat(chosen, F.array(m))))


def find_licenses(documents: DataFrame, text_column: str = "text", least: float = LEAST,
                  templates: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """One row for each licence that a row of ``documents`` states or grants.

    Adds ``license``, ``similarity`` and the most similar ``passage``; a column of
    ``documents`` with one of these names is replaced. A passage counts for one template
    only (of equals, the last name in the alphabet). Null and empty texts have no
    row. Every template must have at least two words.
    """
    spark = documents.sparkSession
    new = ("license", "similarity", "passage")
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(templates)], "i int, t string")
    pairs = {r["i"]: r["p"] for r in table.select("i", F.array_distinct(word_pairs(F.col("t"))).alias("p")).collect()}
    probes, known = set(), []
    for i, (name, _) in enumerate(templates):
        n = len(pairs[i])
        # Dice >= least needs this many common pairs, so the rest plus one always meets one.
        common = math.ceil(least * n / (2 - least) - 1e-9)
        probes.update(sorted(pairs[i])[:n - common + 1])
        known.append({"license": name, "n": n, "low": common, "high": math.floor(n * (2 - least) / least + 1e-9),
                      "pairs": pairs[i]})
    kept = [c for c in documents.columns if c not in new]
    text = F.col(text_column)
    hopeful = documents.where(F.arrays_overlap(word_pairs(text), _numbers(sorted(probes))))
    licensed = _numbers(sorted({p for found in pairs.values() for p in found}))
    likely = _bound(F.array_intersect(word_pairs(text), licensed), lambda own: F.filter(
        F.from_json(F.lit(json.dumps(known)), TEMPLATE),
        lambda t: (F.size(own) >= t["low"]) & (F.size(F.array_intersect(t["pairs"], own)) >= t["low"])))
    pieces = F.split(text, UNIT_BREAK)
    # Only texts with a likely template are cut.
    alike = hopeful.withColumn("_found", _bound(likely, lambda some: F.when(F.size(some) > 0, _bound(
        _units(pieces), lambda units: _bound(F.flatten(F.transform(some, lambda t: _matches(units, t, least))), _apart)))))
    names = F.array_distinct(F.col("_found.license"))
    one = F.transform(names, lambda n: F.array_max(F.transform(
        F.filter("_found", lambda m: m["license"] == n),
        lambda m: F.struct(m["similarity"], m["license"], m["first"], m["last"]))))
    # A plain explode would first filter by the size of its array, and so compute all of it again.
    best = alike.withColumn("_best", F.explode_outer(one)).where("_best is not null")
    length = F.col("_best.last") - F.col("_best.first") + 1
    passage = F.btrim(F.array_join(F.slice(pieces, F.col("_best.first") + 1, length), ""), F.lit(" \t\r\n"))
    return best.select(*kept, F.col("_best.license").alias("license"), F.col("_best.similarity").alias("similarity"),
                       passage.alias("passage"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements and licence texts in documents."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return find_licenses(documents.select("doc_id", "source", "text")).drop("text")
