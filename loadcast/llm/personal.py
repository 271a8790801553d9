"""Personal data: known formats, and terms that give a person's data away.

E-mail addresses, network addresses, card and phone numbers are found by
pattern. Such a value is an entity to protect, and so are words that reveal it:
the corpus shows how strongly a nearby term points to an entity, by their
pointwise mutual information as a share of the entity's own information content.
A term at 1 occurs with that entity only. Terms over the disclosure limit are
reported wherever they stand, also in documents without the entity; they can
then be removed or generalised along with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.spans import Span, digest, joined, redact
from loadcast.llm.storage import cut
from loadcast.llm.text import slices, text_view, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NETWORK_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

REACH = 8  # terms on either side of an entity
SUPPORT = 3  # different surroundings that must show a term with an entity
DISCLOSURE = 0.9
TERM_BLOCK = 1_000_000
TERM = re.compile(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
# Everything in ASCII but letters separates terms.
SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and (text[begin - 1].isascii() and text[begin - 1].isalnum() or text[begin - 1] in "._%+-"):
            begin -= 1
        if begin < at and (domain := DOMAIN.match(text, at + 1)):
            yield begin, (done := domain.end())
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether a digit string has a valid Luhn check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[Span]:
    """Leftmost matches of each format that don't overlap within their kind; a match that fails its check is dropped."""
    spans: list[Span] = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in NETWORK_ADDRESS.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def surroundings(text: str, spans: list[Span]) -> list[dict]:
    """Terms near each entity: entity, a digest of the surroundings, and each term's hash and place."""
    begins = sorted(a for _, a, _ in spans)
    reach = list(accumulate((b for _, _, b in sorted(spans, key=lambda s: s[1])), max))
    near = []
    for _, start, end in spans:
        first, last = max(0, start - 40 * REACH), end + 40 * REACH
        left = [m for m in TERM.finditer(text, first, start) if not (m.start() == first > 0 and TERM.match(text[first - 1]))][-REACH:]
        right = [m for m, _ in zip(TERM.finditer(text, end, last), range(REACH)) if not (m.end() == last < len(text) and TERM.match(text[last]))]
        # A term lies free if no span that begins before its end reaches beyond its start.
        near.append([m for m in left + right if (i := bisect_left(begins, m.end())) == 0 or reach[i - 1] <= m.start()])
    terms = [m[0] for found in near for m in found]
    if not terms:
        return []
    data, offsets = text_view(pa.array(terms))
    hashes = word_hashes(data, offsets, SEPARATORS)[0].view(np.int64)
    out, done = [], 0
    for (kind, start, end), found in zip(spans, near):
        own = hashes[done : done + len(found)]
        entity, around, done = f"{kind}:{text[start:end].lower()}", int(np.bitwise_xor.reduce(own)), done + len(found)
        out += [{"entity": entity, "around": around, "term": h, "start": m.start(), "end": m.end()} for h, m in zip(own.tolist(), found)]
    return out


def uncovered(terms: list[Span], spans: list[Span]) -> list[Span]:
    """Terms that don't lie wholly inside one of the other spans."""
    ordered = sorted(spans, key=lambda s: s[1])
    out, reach, i = [], 0, 0
    for term in sorted(terms, key=lambda t: t[1]):
        while i < len(ordered) and ordered[i][1] <= term[1]:
            reach = max(reach, ordered[i][2])
            i += 1
        if term[2] > reach:
            out.append(term)
    return out


def term_blocks(terms: DataFrame) -> Iterator[np.ndarray]:
    """The column ``term`` in sorted blocks of at most about ``TERM_BLOCK`` terms, for one pass over the texts each."""
    blocks = -(-terms.count() // TERM_BLOCK)
    for k in range(blocks):
        yield np.sort(terms.where(F.pmod("term", F.lit(blocks)) == k).toPandas()["term"].to_numpy(dtype=np.int64))


def occurrences(batches: Iterator[pa.RecordBatch], block: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Every place of a block's terms, by slice of rows: the slice, and each place's row, word number in the row and term number."""
    maybe = np.zeros(1 << 24, dtype=bool)
    maybe[block.view(np.uint64) >> np.uint64(40)] = True
    for part in (p for b in batches for p in slices(b, "text")):
        hashes, rows = word_hashes(*text_view(part.column("text")), SEPARATORS)
        near = np.flatnonzero(maybe[hashes >> np.uint64(40)])
        found = hashes[near].view(np.int64)
        at = np.minimum(np.searchsorted(block, found), len(block) - 1)
        same = block[at] == found
        row = np.searchsorted(rows, near[same], side="right") - 1
        yield part, row, near[same] - rows[row], at[same]


def documents_with_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of the given terms occurs (columns term, documents)."""
    def count(block: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(block), dtype=np.int64)
            for _, row, _, at in occurrences(batches, block):
                totals += np.bincount(np.unique(row * len(block) + at) % len(block), minlength=len(block))
            seen = np.flatnonzero(totals)
            yield pa.record_batch([pa.array(block[seen]), pa.array(totals[seen])], names=["term", "documents"])
        return run

    found = documents.sparkSession.createDataFrame([], "term long, documents long")
    for block in term_blocks(terms):
        found = found.unionByName(documents.select("text").mapInArrow(count(block), "term long, documents long"))
    return found.groupBy("term").agg(F.sum("documents").alias("documents"))


def places_of_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Start and end of every occurrence of the given terms (columns of, key, terms), for the documents that hold any.

    ``of`` and ``key`` are the columns doc_id and text_key of ``documents``;
    repeated rows give one.
    """
    schema = "of long, key long, terms array<struct<start: int, end: int>>"
    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def locate(block: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, row, word, _ in occurrences(batches, block):
                held, first = np.unique(row, return_index=True)
                spans = []
                for r, numbers in zip(held.tolist(), np.split(word, first[1:])):
                    wanted = set(numbers.tolist())
                    spans.append([{"start": m.start(), "end": m.end()} for i, m in enumerate(TERM.finditer(part.column("text")[r].as_py())) if i in wanted])
                yield pa.record_batch([part.column("doc_id").take(pa.array(held)), part.column("text_key").take(pa.array(held)), pa.array(spans, places)],
                                      names=["of", "key", "terms"])
        return run

    found = documents.sparkSession.createDataFrame([], schema)
    for block in term_blocks(terms):
        found = found.unionByName(documents.select("doc_id", "text_key", "text").mapInArrow(locate(block), schema))
    return found.groupBy("of", "key").agg(F.flatten(F.collect_set("terms")).alias("terms"))


def revealing_terms(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pairs of entity and term whose disclosure reaches the limit, with that share (columns entity, term, disclosure).

    Probabilities are shares of all documents. A pair counts only if at least
    ``SUPPORT`` different surroundings show it, so copies of one text are no
    evidence.
    """
    pairs = cut(
        mentions.groupBy("entity", "term")
        .agg(F.countDistinct("around").alias("support"), F.countDistinct("doc_id", "text_key").alias("together"))
        .where(F.col("support") >= SUPPORT))
    entities = mentions.groupBy("entity").agg(F.countDistinct("doc_id", "text_key").alias("with_entity"))
    terms = documents_with_terms(documents, pairs.select("term").distinct())
    total = float(max(documents.count(), 1))
    information = F.log2(total / F.col("with_entity"))
    mutual = F.log2(F.col("together") * total / (F.col("with_entity") * F.col("documents")))
    return (
        pairs.join(entities, "entity").join(terms, "term")
        .select("entity", "term", F.when(information > 0, mutual / information).otherwise(0.0).alias("disclosure"))
        .where(F.col("disclosure") >= DISCLOSURE)
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text: counts per known format, a digest of those spans, and all spans.

    Positions are code points with an exclusive end. A null text counts as
    empty. Terms that reveal an entity are added as spans of kind ``term`` at
    every place in every text, unless a known format covers the place. Repeated
    rows give equal results and count as one document in the corpus statistics
    of entities.
    """
    return keyed_spans(documents).drop("text_key")


def without_personal_data(documents: DataFrame, remove: bool = False) -> DataFrame:
    """Every document with all its columns, and its personal data and revealing terms generalised to their kind or removed."""
    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py(), s.as_py(), remove) for t, s in zip(texts, spans)], pa.string())

    found = (
        keyed_spans(documents).where("spans != ''").select(F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "spans")
        .dropDuplicates(["of", "key"])
    )
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    return (
        rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left")
        .select(F.col("row").withField("text", cleaned("row.text", "spans")).alias("row")).select("row.*")
    )


def keyed_spans(documents: DataFrame) -> DataFrame:
    """The columns of ``find_personal_data`` and text_key, a hash of the text."""
    schema = ("doc_id long, text_key long, base string, near array<struct<entity: string, around: long, term: long, start: int, end: int>>")
    near = pa.list_(pa.struct([("entity", pa.string()), ("around", pa.int64()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, around = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = known_formats(text)
                base.append(joined(spans, KINDS))
                around.append(surroundings(text, spans))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(base, pa.string()), pa.array(around, near)],
                                  names=["doc_id", "text_key", "base", "near"])

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    described = cut(keyed.mapInArrow(run, schema))
    mentions = described.where(F.size("near") > 0).select("doc_id", "text_key", F.inline("near"))
    added = places_of_terms(keyed, cut(revealing_terms(documents, mentions).select("term").distinct()))

    @F.arrow_udf("struct<n_email: long, n_ip: long, n_card: long, n_phone: long, base_sha256: string, spans: string>")
    def report(base: pa.Array, terms: pa.Array) -> pa.Array:
        rows = []
        for listed, extra in zip(base.to_pylist(), terms.to_pylist()):
            counts = Counter(s.split(":")[0] for s in listed.split(",") if s)
            every = listed
            if extra:
                spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in listed.split(",") if s)]
                every = joined(spans + uncovered([("term", t["start"], t["end"]) for t in extra], spans), KINDS)
            rows.append({**{f"n_{k}": counts[k] for k in KINDS[:4]}, "base_sha256": digest(listed), "spans": every})
        return pa.array(rows, pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS[:4]), ("base_sha256", pa.string()), ("spans", pa.string())]))

    return (
        described.select("doc_id", "text_key", "base")
        .join(added, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left")
        .select("doc_id", "text_key", report("base", "terms").alias("r")).select("doc_id", "text_key", "r.*")
    )
