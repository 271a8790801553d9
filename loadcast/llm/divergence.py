"""How far the sources of each language differ in their vocabulary.

Identical texts of a language are collapsed first, with the number of copies in
each source, so that a text is read and tokenized once however often it was
scraped. Its terms then count once for every copy. Sources are compared on
sparse counts: only terms that a source uses make rows, and what the unused ones
add to a pair follows from their number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import cut, small_side

# Everything in ASCII but letters separates terms; all bytes of other characters lie above ASCII.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
BUFFERED_TERMS = 1_000_000


def collapsed_texts(documents: DataFrame) -> DataFrame:
    """Every different text of each lang once, with ``held``: how many rows of each source have it.

    Copies within an Arrow batch are merged before the shuffle, so a text that a
    third of all rows repeat doesn't flood the task it goes to.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = pa.Table.from_batches([batch]).group_by(["lang", "source", "text"]).aggregate([([], "count_all")])
            yield from same.rename_columns(["lang", "source", "text", "n"]).combine_chunks().to_batches()

    filled = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (
        filled.mapInArrow(merge, "lang string, source string, text string, n long").repartition("lang", "text")
        .groupBy("lang", "text", "source").agg(F.sum("n").alias("n"))
        .groupBy("lang", "text").agg(F.collect_list(F.struct("source", "n")).alias("held"))
    )


def term_counts(texts: DataFrame) -> DataFrame:
    """How often the texts of each source have each common term of their lang (columns lang, source, term, n).

    Common terms occur in at least ``MIN_DOCUMENTS`` documents of the lang. Rows
    with an empty term give the number of documents of a source. Tasks send one
    row per lang and term, with the counts of all sources in it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: dict[str, Counter[bytes]] = {}
        occurrences: dict[str, dict[str, Counter[bytes]]] = {}
        for batch in batches:
            for lang, text, held in zip(*(batch.column(c) for c in ("lang", "text", "held"))):
                lang, held = lang.as_py(), held.as_py()
                terms = TERM.findall(text.as_py().encode().lower())
                sources = occurrences.setdefault(lang, {})
                add(documents.setdefault(lang, Counter()), set(terms), sum(h["n"] for h in held))
                for h in held:
                    add(sources.setdefault(h["source"], Counter()), terms, h["n"])
            if sum(map(len, documents.values())) > BUFFERED_TERMS:
                yield from (term_rows(lang, documents.pop(lang), occurrences.pop(lang)) for lang in list(documents))
        yield from (term_rows(lang, documents[lang], occurrences[lang]) for lang in documents)

    counts = texts.mapInArrow(run, "lang string, term string, documents long, held array<struct<source: string, n: long>>").repartition("lang", "term")
    common = F.sum("documents").over(Window.partitionBy("lang", "term")) >= MIN_DOCUMENTS
    return (
        counts.withColumn("common", common).where("common or term = ''").select("lang", "term", F.inline("held"))
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    )


def add(counts: Counter[bytes], terms: list[bytes] | set[bytes], copies: int) -> None:
    """Count the terms of a text that occurs ``copies`` times, and the text itself under the empty term."""
    if copies == 1:
        counts.update(terms)
    else:
        for term, n in Counter(terms).items():
            counts[term] += n * copies
    counts[b""] += copies


def term_rows(lang: str, documents: Counter[bytes], sources: dict[str, Counter[bytes]]) -> pa.RecordBatch:
    """One row per term with its number of documents and its count in each source."""
    place = {term: i for i, term in enumerate(documents)}
    at = np.concatenate([np.fromiter(map(place.__getitem__, counts), np.int64, len(counts)) for counts in sources.values()])
    n = np.concatenate([np.fromiter(counts.values(), np.int64, len(counts)) for counts in sources.values()])
    order = np.argsort(at, kind="stable")
    name = np.repeat(np.arange(len(sources)), [len(counts) for counts in sources.values()])[order]
    held = pa.StructArray.from_arrays([pa.array(sources.keys(), pa.string()).take(pa.array(name)), pa.array(n[order])], ["source", "n"])
    ends = np.append(0, np.cumsum(np.bincount(at, minlength=len(place))))
    return pa.record_batch([pa.array([lang] * len(place), pa.string()), pa.array(place, pa.binary()).cast(pa.string()), pa.array(documents.values(), pa.int64()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)], names=["lang", "term", "documents", "held"])


def share(count: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1; whole numbers throughout."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * whole(count + 2), whole(F.greatest(total + 2 * kept, F.lit(1))))


def difference(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of differences over all kept terms for each ordered pair of sources of a lang (lang, source, item, value).

    ``used`` has the share ``p`` of each term that a source uses, ``groups`` for each
    source the share ``unused`` of any other term. Each source's used terms are
    first set against the other's unused share, then the terms that both use are
    put right, and terms that neither uses are counted, not listed.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"), F.col("terms").alias("item_terms"))
    meeting = groups.join(other, "lang").where("source != item")
    neither = meeting.select("lang", "source", "item", ((F.col("kept") - F.col("terms") - F.col("item_terms")) * difference(F.col("unused"), F.col("item_unused"))).alias("value"))
    levels = used.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    one = levels.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * difference(F.col("p"), F.col("item_unused"))).alias("value"))
    right = used.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("item_unused"))
    p, q, none, item_none = (F.col(c) for c in ("p", "q", "unused", "item_unused"))
    both = used.join(right, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(difference(p, q) - difference(p, item_none) - difference(none, q) + difference(none, item_none)).alias("value"))
    mirrored = lambda df: df.unionByName(df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return neither.unionByName(mirrored(one)).unionByName(mirrored(both)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """Distance of each source to every other source of its lang, and the terms that set it apart.

    Terms are runs of letters, A-Z lower-cased, in at least ``MIN_DOCUMENTS``
    documents of the lang. Part ``pair`` has one row per other source, part ``term``
    the ``TOP_TERMS`` terms that the source uses more than its lang does; ``rank``
    counts from 1 by falling value, then by item. Null text, lang and source count
    as empty. Repeated rows count as often as they occur, and other columns play
    no part. A lang without kept terms has value 0 for its pairs.
    """
    counts = cut(term_counts(collapsed_texts(documents)))
    used = counts.where("term != ''")
    sizes = used.groupBy("lang").agg(F.countDistinct("term").alias("kept"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("terms"))
    zero = F.lit(0).cast("long")
    groups = small_side(cut(
        counts.where("term = ''").select("lang", "source").join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("kept", "total", "terms")))
        .withColumn("unused", share(zero, F.col("total"), F.col("kept")))))
    used = used.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", "unused", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept"))
    usual = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang").select(
        "lang", F.col("term"), share(F.col("n"), F.col("total"), F.col("kept")).alias("q"))
    own = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = used.join(usual, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    top = terms.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= TOP_TERMS)
    pairs = source_pairs(used, groups).withColumn("rank", F.row_number().over(own))
    labelled = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return labelled(pairs, "pair").unionByName(labelled(top, "term"))
