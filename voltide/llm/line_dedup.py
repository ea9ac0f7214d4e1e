"""Near-duplicate line removal with a segment-partition edit join.

A line within ``max_edits`` edits of another keeps at least one of
``max_edits`` + 1 segments of it unchanged.  Every distinct line is indexed
by its segments, keyed with segment number and line length, and probes the
index of each length in reach with those substrings that the segment could
have moved to.  Candidates are verified with a bit-parallel edit distance on
the band of diagonals that so many edits can reach.  All work is done by
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.sources.store import Workspace

#: Expected lines in a block of a segment's index.
BLOCK_LINES = 1000
#: A screen of hashes has up to 2 ** SCREEN_BITS rows of 64 bits.
SCREEN_BITS = 20


def screened(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose 64-bit hash ``key`` is not in ``wanted``.

    The wanted hashes set bits in a table of at most 2 ** SCREEN_BITS rows,
    which goes to the rows.  An inner join with ``wanted`` must follow; it has
    to move only the rows that pass.  (A semi join would be planned before the
    screen.)  With many more wanted hashes than bits more rows pass, but the
    result stays the same.
    """
    slot = F.shiftrightunsigned(key, 64 - SCREEN_BITS)
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    screen = wanted.groupBy(slot.alias("__slot")).agg(F.bit_or(bit).alias("__bits"))
    return (rows.join(F.broadcast(screen), slot == F.col("__slot")).where(F.col("__bits").bitwiseAND(bit) != 0)
            .drop("__slot", "__bits"))


def segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """The index keys that ``lines(line_key, words)`` probe: ``(line_key, segment, indexed)``.

    A line probes the index of lines of its length and down to ``max_edits``
    shorter ones, and is ``indexed`` itself under its own segments.  Segments
    are cut from a coding of four bytes a character, which needs no search
    for the place where a character starts.
    """
    parts = max_edits + 1
    # At most ``number`` edits lie before the segment and max_edits - number after it.
    places = [(number, shorter, moved) for shorter in range(parts) for number in range(parts)
              for moved in range(max(-number, shorter - (max_edits - number)), min(number, shorter + (max_edits - number)) + 1)]
    places = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("number", "shorter", "moved"), place)]) for place in places])
    # The last segments take one character more where they must.
    of_length, number = F.col("length") - F.col("shorter"), F.col("number")
    base, short_ones = F.floor(of_length / parts).cast("int"), parts - of_length % parts
    start = base * number + F.greatest(number - short_ones, F.lit(0)) + F.col("moved")
    size = base + F.when(number >= short_ones, 1).otherwise(0)
    return (lines.select("line_key", F.char_length("words").alias("length"), F.encode("words", "UTF-32").alias("coded"))
            .select("line_key", "length", "coded", F.inline(places))
            .select("line_key", F.xxhash64(F.substring("coded", 4 * start + 1, 4 * size), number, of_length).alias("segment"),
                    ((F.col("shorter") == 0) & (F.col("moved") == 0)).alias("indexed")))


def within_edits(left: str, right: str, max_edits: int) -> Column:
    """Whether two string columns, whose lengths differ by at most ``max_edits``, are within so many edits.

    Column j of the edit matrix is held as vertical differences (+1 and -1
    bits) of the rows j - max_edits to j + max_edits.  The distance is
    followed down the lowest diagonal to the last row, and along it after.
    """
    t, width = max_edits, 2 * max_edits + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    equal = " | ".join(f"if(get(p.a, j + {k - t - 1}) = get(p.b, j - 1), {1 << k}L, 0L)" for k in range(width))

    def let(name, value, body):
        return f"transform(array({value}), {name} -> {body})[0]"

    last = f"(size(p.a) - j + {t})"  # the last row's place in the band
    step = let("eq", equal, let(
        "d0", f"(((((eq & s.vp) + s.vp) ^ s.vp) | eq | s.vn) & {full}L)", let(
            "h", f"named_struct('up', (s.vn | ~(d0 | s.vp)) & {full}L, 'down', d0 & s.vp)", f"""named_struct(
                'vp', (h.down | ~(shiftrightunsigned(d0, 1) | h.up)) & {full}L,
                'vn', shiftrightunsigned(d0, 1) & h.up,
                'distance', s.distance + cast(if(j + {t} <= size(p.a), if((d0 & {top}L) = 0, 1, 0),
                    (shiftright(h.up, {last}) & 1) - (shiftright(h.down, {last}) & 1)) as int))""")))
    start = f"named_struct('vp', {full ^ ((1 << t) - 1)}L, 'vn', 0L, 'distance', {t})"
    return F.expr(let("p", f"struct(split({left}, '') as a, split({right}, '') as b)",
                      f"aggregate(sequence(1, size(p.b)), {start}, (s, j) -> {step}, s -> s.distance <= {t})"))


def letter_parity(line: str) -> Column:
    """One bit per character (modulo 64): whether it occurs an odd number of times.  An edit flips at most two bits."""
    return F.expr(f"aggregate(split({line}, ''), 0L, (seen, c) -> seen ^ shiftleft(1L, ascii(c) % 64))")


def _close_to_earlier(all_lines: DataFrame, max_edits: int, work: Workspace) -> DataFrame:
    """Keys of the lines in ``all_lines(line_key, at, words)`` with an earlier line within ``max_edits`` edits.

    Only hashes are exchanged to find the segments at which different lines
    meet; words follow for lines that meet.  These are first compared with
    the earliest line of the segment, which settles groups of copies.  Lines
    still open meet the segment's index in blocks: one row holds a probing
    line and a whole block, and only pairs whose letter parities allow so few
    edits leave it.
    """
    keys = segment_keys(all_lines, max_edits)
    shared = work.save(keys.groupBy("segment").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"),
                                                   F.max("indexed").alias("indexed"))
                       .where("indexed and low != high").select("segment"), "shared-segments")
    keys = work.save(screened(keys, "segment", shared).join(shared, "segment").distinct(), "line-probes")
    owners = keys.where("indexed").groupBy("segment").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
    hits = keys.join(owners, "segment").where("low != line_key or high != line_key").select("segment", "line_key").distinct()
    met = work.save(keys.where("indexed").unionByName(hits.withColumn("indexed", F.lit(False))), "line-meetings")
    work.drop("shared-segments", "line-probes")
    meeting = met.select("line_key").distinct()
    lines = work.save(screened(all_lines, "line_key", meeting).groupBy("line_key").agg(F.min("at").alias("first"), F.first("words").alias("words"))
                      .join(meeting, "line_key").withColumn("parity", letter_parity("words")), "lines-that-meet")

    def confirmed(pairs):
        earlier = lines.select(F.col("line_key").alias("early"), F.col("words").alias("early_words"))
        return (pairs.distinct().join(lines.select("line_key", "words"), "line_key").join(earlier, "early")
                .where(within_edits("words", "early_words", max_edits)).select("line_key").distinct())

    few_flips = f"bit_count(parity ^ other.parity) <= {2 * max_edits}"
    met = met.join(lines.drop("words"), "line_key")
    earliest = work.save(met.groupBy("segment").agg(F.min(F.struct("first", "line_key", "parity")).alias("other"))
                               .select("segment", F.struct("other.line_key", "other.parity").alias("other")), "earliest-lines")
    settled = work.save(
        confirmed(met.join(earliest, "segment").where(f"line_key != other.line_key and {few_flips}")
                  .select("line_key", F.col("other.line_key").alias("early"))), "settled-lines")

    met = met.join(settled.withColumn("settled", F.lit(True)), "line_key", "left").withColumn("settled", F.col("settled").isNotNull())
    # The earliest line of a segment has nothing to find there, and every other line has been compared with it.  So there
    # must be a third line, and an open one that is not the earliest.  Indexed lines also probe, unless one is alone.
    still_open = F.when(~F.col("settled"), F.col("line_key"))
    segments = (met.groupBy("segment").agg(F.min(still_open).alias("low"), F.max(still_open).alias("high"),
                                           F.count_if("indexed").alias("n_indexed"), F.count_if(~F.col("indexed")).alias("n_probing"))
                .where("low is not null and n_probing + if(n_indexed = 1, 1, 0) > 2")
                .join(earliest, "segment").where("low != other.line_key or high != other.line_key")
                .select("segment", F.ceil(F.col("n_indexed") / BLOCK_LINES).cast("int").alias("blocks")))
    met = work.save(met.join(segments, "segment"), "open-line-meetings")
    blocks = (met.where("indexed").groupBy("segment", F.pmod(F.xxhash64("line_key"), "blocks").cast("int").alias("block"))
              .agg(F.collect_list(F.struct("line_key", "first", "parity", "settled")).alias("others"))
              .withColumn("open_others", F.expr("filter(others, other -> not other.settled)")))
    # A settled line only matters to open ones.
    found = (met.where("not indexed").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(blocks, ["segment", "block"])
             .select("line_key", "first", F.explode(F.expr(
                 f"filter(if(settled, open_others, others), other -> other.line_key != line_key and {few_flips}"
                 " and not if(other.first < first, settled, other.settled))")).alias("other")))
    later = F.col("other.first") < F.col("first")
    return settled.unionByName(confirmed(found.select(
        F.when(later, F.col("line_key")).otherwise(F.col("other.line_key")).alias("line_key"),
        F.when(later, F.col("other.line_key")).otherwise(F.col("line_key")).alias("early"))))


def duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_edits: int = 2,
                    min_chars: int = 30) -> DataFrame:
    """The lines of all documents that repeat an earlier line, exactly or within ``max_edits`` edits.

    Lines are separated by line feeds and compared without surrounding
    blanks; those under ``min_chars`` characters are never repeats, since
    short phrases recur in unrelated texts.  Documents come in order of their
    ids.  The first of several equal lines stays, unless a different line
    that is close to it comes first.  Rows without an id or text have no
    lines.  Returns ``doc_id``, ``text_key`` (a hash of the text) and
    ``line`` (the number from 0).
    """
    work = Workspace(docs.sparkSession, "lines")
    lines = (docs.where(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line", "raw"))
             .select(F.struct("doc", "text_key", "line").alias("at"), F.trim("raw", F.lit(" \t\r")).alias("words"))
             .where(F.char_length("words") >= min_chars)
             .withColumn("line_key", F.xxhash64("words")))
    late = work.save(_close_to_earlier(lines, max_edits, work), "late-lines")
    work.drop("line-meetings", "lines-that-meet", "earliest-lines", "settled-lines", "open-line-meetings")
    repeated = lines.groupBy("line_key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    removed = work.save(repeated.join(late.withColumn("late", F.lit(True)), "line_key", "full"), "repeated-lines")
    return (screened(lines.select("line_key", "at"), "line_key", removed).join(removed, "line_key")
            .where("late or at != first").select(F.col("at.doc").alias(doc_id), "at.text_key", "at.line"))


def duplicate_document_lines(spark: SparkSession, data: str) -> DataFrame:
    """For every document with repeated lines, how many it has and which."""
    repeated = duplicate_lines(spark.read.parquet(f"{data}/documents.parquet"))
    return repeated.groupBy("doc_id").agg(F.count("*").alias("n_repeated"), F.sort_array(F.collect_list("line")).alias("lines"))


def remove_duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without their repeated lines; columns stay as they are.

    A document that only repeats earlier lines is removed; one that had no
    text before stays.
    """
    repeated = (duplicate_lines(docs, doc_id, text, **options).groupBy(doc_id, "text_key")
                .agg(F.collect_set("line").alias("__lines")).withColumnRenamed(doc_id, "__doc").withColumnRenamed("text_key", "__key"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("__lines", i)), "\n")
    joined = docs.join(repeated, (F.col(doc_id) == F.col("__doc")) & (F.xxhash64(text) == F.col("__key")), "left")
    return (joined.withColumn(text, F.when(F.col("__lines").isNull(), F.col(text)).otherwise(kept))
            .where(F.col("__lines").isNull() | (F.trim(F.col(text), F.lit(" \t\r\n")) != "")).select(*docs.columns))
