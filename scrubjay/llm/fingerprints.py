"""Order-independent document fingerprints that can be updated.

A paragraph is hashed to a vector and a document's fingerprint is the sum of its
paragraphs' vectors, each component modulo a power of two.  So the order of paragraphs
doesn't matter, and a paragraph is inserted or deleted by adding or subtracting its
vector, without the rest of the text.

Four components of 32 bits come from the whole paragraph and decide equality.  The
others are 64 components, two to a long, which count set bits in the hashes of the
paragraph's word pairs.  How far such counts lie apart in two fingerprints
estimates how many word pairs the two texts don't share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.llm.common import read_documents, settled, text_or_empty

WHOLE, LONGS = 4, 32
#: The lowest bit of each of the two components in a long.
LOW_BITS = 1 << 32 | 1
#: Documents are put in order within blocks of so many ids.
IDS_PER_BLOCK = 1024


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (array of longs: four paragraph hashes, the number of word
    pairs, the bit counts), one row for each distinct value of ``keys``.

    Texts under equal keys are added up as if they were one.  Null counts as empty; an
    empty text is one empty paragraph.  Other columns are left out.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(text_or_empty(text), "\n", -1)).alias("_paragraph"))
    words = paragraphs.select(*keys, F.split("_paragraph", r"[\x20\x09-\x0D]+").alias("_words"),
                              *[F.xxhash64("_paragraph", F.lit(i)).alias(f"_whole{i}") for i in (1, 2)])
    pairs = F.transform("_words", lambda word, i: F.xxhash64(word, F.get(F.col("_words"), i + 1)))
    pairs = words.select(*keys, "_whole1", "_whole2", F.posexplode(pairs).alias("_at", "_pair"))
    halves = [half for name in ("_whole1", "_whole2")
              for half in (F.col(name).bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(name, 32))]
    whole = [F.pmod(F.sum(F.when(F.col("_at") == 0, half).otherwise(0)), F.lit(1 << 32)) for half in halves]
    counts = [F.sum(F.shiftrightunsigned("_pair", i).bitwiseAND(F.lit(LOW_BITS))) for i in range(LONGS)]
    parts = [part.alias(f"_{i}") for i, part in enumerate([*whole, F.count("*"), *counts])]
    return pairs.groupBy(*keys).agg(*parts).select(
        *keys, F.array(*[f"_{i}" for i in range(len(parts))]).alias("fingerprint"))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of the paragraphs of ``a`` with those of ``b`` inserted, or deleted
    where ``sign`` is -1."""
    total = F.zip_with(a, b, lambda x, y: x + y * sign)
    return F.transform(total, lambda x, i: F.when(i < WHOLE, F.pmod(x, F.lit(1 << 32))).otherwise(x))


def _components(fingerprint: Column) -> Column:
    """The signed value of each bit count: how much it exceeds what chance gives."""
    pairs, counts = F.get(fingerprint, F.lit(WHOLE)), F.slice(fingerprint, WHOLE + 2, LONGS)
    return F.concat(F.transform(counts, lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)) * 2 - pairs),
                    F.transform(counts, lambda x: F.shiftrightunsigned(x, 32) * 2 - pairs))


def _squares(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two fingerprints' texts have in common: 0 to 1, 1
    for equal fingerprints.  Its error is about 0.1 with 64 components."""
    x, y = _components(a), _components(b)
    apart = _squares(F.zip_with(x, y, lambda p, q: p - q))
    alike = 1 - apart / (_squares(x) + _squares(y))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), alike)), F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, text (null as empty) and next_text, in descending order of doc_id;
    the last row is followed by the first.  Null ids come last, and rows of one id stand in
    the order of their texts' hashes.  ``block`` and ``place`` say where a row stands,
    ``next_block`` and ``next_place`` where the next one does.

    Rows are ordered within blocks of ids, so no task holds more than a few blocks; only the
    last row of a block takes its next text from another block.
    """
    block = F.coalesce(F.floor(F.col("doc_id") / IDS_PER_BLOCK), F.lit(-(1 << 62)))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("text")]
    inside = Window.partitionBy("block").orderBy(*order)
    rows = (docs.select("doc_id", text_or_empty().alias("text"),
                        block.alias("block"))
            .withColumns({"place": F.row_number().over(inside), "next_text": F.lead("text").over(inside)}))

    # One row for every thousand ids or so.
    across = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = docs.select(block.alias("block")).distinct()
    blocks = blocks.select("block", F.coalesce(F.lead("block").over(Window.orderBy(F.desc("block"))),
                                               F.first("block").over(across)).alias("next_block"))
    firsts = rows.filter("place = 1").select(F.col("block").alias("next_block"), F.col("text").alias("next_text"))
    lasts = rows.filter("next_text is null").drop("next_text").join(blocks, "block").join(firsts, "next_block")
    others = rows.filter("next_text is not null").withColumns(
        {"next_block": F.col("block"), "next_place": F.col("place") + 1})
    return others.unionByName(lasts.withColumn("next_place", F.lit(1)))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last half is replaced
    by the beginning of the next document, with the likeness of the fingerprints.

    Shows how far fingerprints tell revised documents from unrelated ones."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    place, onward = ["block", "place"], ["next_block", "next_place"]
    texts = with_next(read_documents(spark, base_dir)).withColumn("edited", edited)
    facts = texts.select(*place, *onward, "doc_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    versions = texts.select(*place, F.posexplode(F.array("text", "edited")).alias("version", "version_text"))
    both = fingerprints(versions, [*place, "version"], "version_text").groupBy(*place).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
    known = settled(facts.join(both, place))
    after = known.select(*[F.col(a).alias(b) for a, b in zip(place, onward)], F.col("fingerprint").alias("next_fingerprint"))
    return (known.join(after, onward)
            .withColumns({"near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
                          "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint"))})
            .withColumns({name: as_text(F.col(name)) for name in ("fingerprint", "edited_fingerprint")})
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    "near_edited", "near_next"))
