"""How far the word use of each source is from that of the other sources of its language.

A source's shares of all kept terms are smoothed and scaled to whole numbers, so every figure is exact. Two
sources are compared over all kept terms: those that both use, those that one uses and those that neither
uses. Only the first two kinds are ever looked at. Each source's terms travel once, as sorted arrays cut
into slices of the term ids, and a task compares all pairs of sources on one slice.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stored

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
#: Terms in the report of each source.
TOP_TERMS = 200
#: Distinct terms that a counting task holds before it passes them on.
HELD_TERMS = 1_000_000
#: Terms of all sources, about, that meet in one task, and sources on either side of it.
SLICE_TERMS = 50_000
BLOCK_SOURCES = 32
#: Stands for all terms that a source doesn't use.
NO_TERM = -1
#: Entries of the shorter array that one step of the galloping search places.
STRIDE = 256

#: Everything but ASCII letters and bytes beyond ASCII parts terms; A-Z is read as a-z.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it), added up within each task as far as memory allows."""
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (total, held) in found.items():
                terms = pa.array(total.keys(), pa.binary()).cast(pa.string())
                same = [pa.array([x]).take(pa.array(np.zeros(len(terms), np.int64))) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*same, terms, pa.array(total.values(), pa.int64()), pa.array(map(held.__getitem__, total), pa.int64())], names)
            found.clear()

        for batch in batches:
            for text, lang, source in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                terms = Counter((text.as_py() or b"").translate(_LETTERS).split())
                total, held = found[lang, source]
                for term, n in terms.items():
                    total[term] += n
                held.update(terms.keys())
            if sum(len(total) for total, _ in found.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    named = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    return named.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exact for any counts."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def postings(docs: DataFrame) -> DataFrame:
    """lang, source, term, term_id, n and lang_n (occurrences in the source and in its language) of every kept term."""
    # One exchange serves all three steps: sums by source, sums by language, and ids.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    numbered = counts.withColumn("row", F.monotonically_increasing_id())
    found = numbered.withColumns({"term_id": F.min("row").over(same), "lang_n": F.sum("n").over(same), "held": F.sum("docs").over(same)})
    return stored(found.where(F.col("held") >= LEAST_DOCUMENTS).drop("held", "docs"), "term-postings")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Where each entry of ``short`` belongs in ``long``; both are sorted.

    From where the last entries were found the search doubles its reach until it passes the next ones, then
    looks only there. Stretches of ``long`` without a match are leapt over.
    """
    places, low = np.empty(len(short), np.int64), 0
    for at in range(0, len(short), STRIDE):
        part, reach = short[at : at + STRIDE], STRIDE
        while low + reach < len(long) and long[low + reach] < part[-1]:
            reach *= 2
        places[at : at + STRIDE] = low + np.searchsorted(long[low : low + reach + 1], part)
        low = int(places[min(at + STRIDE, len(short)) - 1])
    return places


def common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the entries that both hold."""
    if len(a) > len(b):
        return common(b, a)[::-1]
    if not len(a):
        return (np.zeros(0, np.int64),) * 2
    places = gallop(a, b)
    hit = np.flatnonzero(b[np.minimum(places, len(b) - 1)] == a)
    return hit, places[hit]


def _price(p: np.ndarray, q: np.ndarray | int) -> int:
    return int(((p - q) ** 2 // q).sum())


def compare(a: tuple, b: tuple) -> tuple[int, int, int]:
    """Summed distance of a from b and of b from a over the terms that either uses, and their number.

    Each side is (term ids, shares, share of a term that it doesn't use).
    """
    (ids_a, p, p0), (ids_b, q, q0) = a, b
    at_a, at_b = common(ids_a, ids_b)
    alone_a, alone_b = np.delete(p, at_a), np.delete(q, at_b)
    p, q = p[at_a], q[at_b]
    zero = lambda x, n: np.full(n, x, np.int64)
    return (
        _price(p, q) + _price(alone_a, q0) + _price(zero(p0, len(alone_b)), alone_b),
        _price(q, p) + _price(alone_b, p0) + _price(zero(q0, len(alone_a)), alone_a),
        len(ids_a) + len(ids_b) - len(at_a),
    )


def compare_slice(table: pa.Table, block: int) -> pa.Table:
    """Compare each pair of sources that meets here: those of one block, or those of two different ones."""
    frame = table.select(["number", "term_id", "p"]).to_pandas().sort_values("term_id")
    arrays = [(number, rows["term_id"].to_numpy(), rows["p"].to_numpy()) for number, rows in frame.groupby("number")]
    sides = [(number, (ids[1:], p[1:], int(p[0]))) for number, ids, p in arrays]  # NO_TERM comes first
    lang, i, j = (table.column(c)[0].as_py() for c in ("lang", "i", "j"))
    rows = []
    for n, (a, left) in enumerate(sides):
        for b, right in sides[n + 1 :]:
            if i == j or a // block != b // block:
                there, back, used = compare(left, right)
                rows += [(lang, a, b, there, used), (lang, b, a, back, used)]
    kinds = (pa.string(), *[pa.int64()] * 4)
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["lang", "number", "other", "value", "used"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: the other sources by distance, and the terms that set a source apart.

    Part ``pair`` ranks every other source of the language by the summed distance over all kept terms. Part
    ``term`` ranks the terms that a source uses more than its language does, up to TOP_TERMS. Null texts,
    languages and sources count as empty strings, every row is a document, a source without kept terms is
    compared like any other, and other columns are not read.
    """
    terms = postings(docs)
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term_id").alias("terms"), F.count(F.lit(1)).alias("rows"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = groups.join(totals, ["lang", "source"], "left").join(whole, "lang", "left").select("lang", "source", *map(zero, ("total", "lang_total", "terms", "rows")))
    lowest = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    groups = groups.withColumns({"number": number, "p0": lowest, "sources": F.count(F.lit(1)).over(Window.partitionBy("lang"))}).checkpoint()

    priced = terms.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    own = priced.withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)

    # Every source is in every slice, if only with its share of an unused term. A block of sources meets
    # itself and every other block of its language.
    slices = F.ceil(F.col("rows") / SLICE_TERMS)
    used = priced.select("lang", "number", "sources", F.pmod(F.xxhash64("term_id"), slices).alias("slice"), "term_id", "p")
    every = F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")
    unused = groups.where("rows > 0").select("lang", "number", "sources", every, F.lit(NO_TERM).cast("long").alias("term_id"), F.col("p0").alias("p"))
    block = F.floor(F.col("number") / BLOCK_SOURCES).alias("block")
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / BLOCK_SOURCES))).alias("met")
    dealt = used.union(unused).select("lang", "slice", block, met, "number", "term_id", "p")
    dealt = dealt.select("lang", "slice", F.least("block", "met").alias("i"), F.greatest("block", "met").alias("j"), "number", "term_id", "p")
    size = BLOCK_SOURCES

    def compare_here(table: pa.Table) -> pa.Table:
        return compare_slice(table, size)

    found = dealt.groupBy("lang", "slice", "i", "j").applyInArrow(compare_here, "lang string, number long, other long, value long, used long")
    found = found.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("used").alias("used"))

    # Terms that neither source uses all have one distance.
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("p0").alias("q0"))
    pairs = groups.join(others, "lang").where("number != other").join(found, ["lang", "number", "other"], "left")
    rest = F.when(F.col("terms") > 0, (F.col("terms") - F.coalesce("used", F.lit(0))) * distance(F.col("p0"), F.col("q0"))).otherwise(0)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + rest).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(own)
