"""Compares the vocabulary of the sources of each language.

Every source gives each common term of its language a smoothed share.  How far
two sources lie apart is the sum, over all terms, of the squared difference of
their shares over the shares' sum.  That only depends on how often each of the
two has the term, so terms are not compared one by one: for each source and
count, a bitmap tells which terms it has just so often.  ``AND`` of two bitmaps
and a popcount give the number of terms with one count here and another there,
and each such cell is multiplied by its distance.  A source's zeros are the
complement of its other bitmaps.

Terms are numbered by frequency and dealt into words of 64 bits; a word of rare
terms has few different counts, so it takes few operations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.operators.numbering import number_rows

# Documents of a language that must have a term.
LEAST_DOCS = 10
# Terms listed for each source.
TOP_TERMS = 10
SCALE = 1_000_000_000
# Terms whose bitmaps are compared in one group, and cells compared at once.
CHUNK = 4096
_CELLS = 1 << 21
# Distinct terms that a task counts before it passes the counts on, and bytes of text cut at once.
_HELD = 400_000
_SLICE = 1 << 22

# Letters of ASCII in lower case and all bytes of other characters; the rest parts terms.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded size."""
    start = 0
    while start < len(text):
        part = text[start : start + _SLICE].translate(_LETTERS)
        if start + _SLICE < len(text) and (end := part.rfind(b" ")) >= 0:
            part = part[: end + 1]
        elif start + _SLICE < len(text):  # a term longer than a slice is taken whole
            part = text[start:].translate(_LETTERS)
            part = part[: part.find(b" ") % (len(part) + 1)]
        start += len(part)
        yield part.split()


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` uses and ``docs`` with each term, by language and source, from columns ``lang``, ``source`` and ``text``.

    The counts are partial: each task gives several rows for one term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = {}
        found: dict[tuple[str, str], Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                n = len(counts)
                terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
                with_term = found[lang, source]
                columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms]
                columns += [pa.array(counts.values(), pa.int64()), pa.array(map(with_term.__getitem__, counts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            uses.clear()
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own: Counter = Counter()
                for terms in _terms(text.as_py()):
                    own.update(terms)
                uses.setdefault((lang, source), Counter()).update(own)
                found.setdefault((lang, source), Counter()).update(own.keys())
            if sum(map(len, uses.values())) > _HELD:
                yield from flush()
        yield from flush()

    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _div(a: Column, b: Column) -> Column:
    """Whole part of a quotient of whole numbers."""
    return F.call_function("div", a, b)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole parts of ``SCALE``, at least 1; exact for any count."""
    uses, all_uses = count.cast("decimal(20,0)"), total.cast("decimal(20,0)")
    return 1 + _div((uses + 2) * F.lit(SCALE).cast("decimal(10,0)"), all_uses + 2 * terms.cast("decimal(18,0)"))


def _compare(levels: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one chunk of its terms.

    ``levels`` has a bitmap for each source, count and word of terms; ``groups``
    has every source with the share of a term that it lacks.
    """
    names = groups["source"].to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    names, lacking = [names[k] for k in order], groups["share"].to_numpy()[order]
    place = {name: k for k, name in enumerate(names)}
    word, share = levels["word"].to_numpy(), levels["share"].to_numpy()
    bits = levels["bits"].to_numpy().view(np.uint64)
    source = np.fromiter(map(place.__getitem__, levels["source"].to_pylist()), np.int64, len(bits))
    total = np.zeros((len(names), len(names)), np.int64)
    for one in np.unique(word):
        at = word == one
        has = np.zeros(len(names), np.uint64)
        np.bitwise_or.at(has, source[at], bits[at])
        none = np.bitwise_or.reduce(has) & ~has
        left = np.flatnonzero(none)
        owner = np.concatenate([source[at], left])
        sort = np.argsort(owner, kind="stable")
        maps, shares = np.concatenate([bits[at], none[left]])[sort], np.concatenate([share[at], lacking[left]])[sort]
        # Each term is in one bitmap of every source, so every source has a run of rows.
        starts = np.searchsorted(owner[sort], np.arange(len(names) + 1))
        first = 0
        while first < len(names):  # as many sources at once as there is room for
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + _CELLS // len(maps), side="right")) - 1)
            rows = slice(starts[first], starts[last])
            both = np.bitwise_count(maps[rows, None] & maps).astype(np.int64)
            cells = both * ((shares[rows, None] - shares) ** 2 // (shares[rows, None] + shares))
            total[first:last] += np.add.reduceat(np.add.reduceat(cells, starts[:-1], axis=1), starts[first:last] - starts[first], axis=0)
            first = last
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = groups["lang"][0].as_py() if len(names) else ""
    label = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": label.take(pa.array(a)), "item": label.take(pa.array(b)), "value": pa.array(total[a, b])})


def divergence(
    docs: DataFrame,
    *,
    language: str = "lang",
    source: str = "source",
    text: str = "text",
    least_docs: int = LEAST_DOCS,
    top: int = TOP_TERMS,
) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Rows
    of part ``pair`` have another source as item and its distance as value, rows
    of part ``term`` one of the ``top`` terms that the source uses more than its
    language does.  Ranks begin at 1 in each source and part; equal values go by
    the item.

    Terms are runs of ASCII letters, without regard to case, and all characters
    outside ASCII; those in fewer than ``least_docs`` documents of a language are
    left out.  Null languages, sources and texts count as empty.  Languages
    without a common term have distances of 0, and those of one source no pairs.
    Repeated rows count each time.  Other columns are left out.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((language, "lang"), (source, "source"), (text, "text"))))
    counts = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("uses"), F.collect_list(F.struct("source", "n")).alias("by"))
    common = common.where(F.col("docs") >= least_docs).drop("docs")
    terms = number_rows(common, [F.col("lang"), F.desc("uses"), F.col("term")], "id", start=0)

    each = terms.select("lang", "term", "id", "uses", F.inline("by"))
    langs = terms.groupBy("lang").agg(F.count("id").alias("terms"), F.sum("uses").alias("all_uses"), F.min("id").alias("least"), F.max("id").alias("most"))
    own = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "all_uses"]).checkpoint()

    each = each.join(groups.select("lang", "source", "total", "terms", "all_uses"), ["lang", "source"])
    each = each.withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int"))
    chunk, word = _div(F.col("id"), F.lit(CHUNK)), _div(F.col("id"), F.lit(64))
    levels = each.groupBy("lang", chunk.alias("chunk"), word.alias("word"), "source", "share").agg(F.bit_or(bit).alias("bits"))
    chunks = F.sequence(*(F.coalesce(_div(F.col(c), F.lit(CHUNK)), F.lit(-1).cast("long")) for c in ("least", "most")))
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    members = groups.select("lang", "source", lacking.alias("share"), F.explode(chunks).alias("chunk"))
    apart = levels.groupBy("lang", "chunk").cogroup(members.groupBy("lang", "chunk")).applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = _share(F.col("uses"), F.col("all_uses"), F.col("terms"))
    more = each.withColumn("usual", usual).where("share > usual")
    gap = F.col("share") - F.col("usual")
    told = more.select("lang", "source", F.col("term").alias("item"), _div(gap * gap, F.col("share") + F.col("usual")).alias("value"))
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.withColumn("rank", ranks).select(*columns("pair")).unionByName(told.withColumn("rank", ranks).where(F.col("rank") <= top).select(*columns("term")))
