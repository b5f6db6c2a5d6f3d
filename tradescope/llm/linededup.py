"""Removes runs of lines that repeat across or within documents, keeping the first copy.

The suffixes of all texts, read as sequences of lines, are sorted by distributed
prefix doubling: ranks of suffixes by their first line give ranks by their first
two lines, those by their first four, and so on. Suffixes that agree in their
first n lines form an interval of the suffix array whose common prefix is n lines
or longer, and all but the earliest of them begin a later copy.

Only runs of MIN_WORDS words or more count. As each line has a word, no interval
deeper than MIN_WORDS lines is needed, so the number of doublings is fixed. Every
repeated run is covered by the shortest long enough stretches that begin or end at
one of its lines, so it is enough to look up the intervals of those stretches.
A suffix leaves the sort as soon as its prefix occurs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.session import materialize

MIN_WORDS = 50
WHITE_SPACE = " \t\r\f\v\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
# Scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, Japanese, Chinese); each character counts as a word.
UNSPACED = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
# A text is known by its document and content, so that rows repeating a doc_id don't mix.
TEXT = ["doc_id", "text_id"]


def _lines(docs: DataFrame) -> DataFrame:
    """Every non-blank line: its number, its place among the non-blank lines, its 96-bit identity and its words."""
    def split(trimmed: str, plain: str) -> str:
        return (f"filter(transform(split(text, '\\n'), (l, i) -> struct(i AS line_no, {trimmed} AS line, {plain} AS plain)), "
                "x -> x.line <> '')")

    # In texts whose words all stand between single spaces, counting spaces gives the same numbers for far less work.
    # The first pattern is a quick one that rules out most texts before the exact one.
    unusual = (f"(text RLIKE '[\t\x0b-\r\x85\xa0\u0e00-\U0010ffff]' AND text RLIKE '[{WHITE_SPACE[1:]}{UNSPACED}]') "
               "OR contains(text, '  ')")
    in_lines = f"IF({unusual}, {split(f"trim(BOTH '{WHITE_SPACE}' FROM l)", 'false')}, {split('trim(l)', 'true')})"
    words = (f"IF(x.plain, octet_length(x.line) - octet_length(replace(x.line, ' ', '')) + 1, "
             f"regexp_count(x.line, '[{UNSPACED}]|[^{WHITE_SPACE}{UNSPACED}]+'))")
    return (docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text")
            .where("doc_id IS NOT NULL AND text <> ''")
            .selectExpr("doc_id", "xxhash64(text) AS text_id", f"posexplode({in_lines}) AS (place, x)")
            .selectExpr("doc_id", "text_id", "place", "x.line_no", "xxhash64(x.line) AS line_a", "hash(x.line) AS line_b",
                        f"{words} AS words"))


def _ranked(keys: DataFrame, *by: str) -> DataFrame:
    """Numbers that follow the order of the keys, of those that occur more than once."""
    repeated = keys.groupBy(*by).agg(F.count("*").alias("copies")).where("copies > 1")
    return materialize(repeated.sort(*by).select(*by, F.monotonically_increasing_id().alias("rank")))


def _doubled(suffixes: DataFrame, length: int) -> DataFrame:
    """Suffixes ranked by twice as many lines: by their own rank, then by that of the suffix ``length`` lines on."""
    ahead = suffixes.selectExpr(*TEXT, "place", "rank AS first", f"""max(rank) OVER (
        PARTITION BY doc_id, text_id ORDER BY place
        RANGE BETWEEN {length} FOLLOWING AND {length} FOLLOWING) AS second""").where("second IS NOT NULL")
    return materialize(ahead.join(_ranked(ahead, "first", "second"), ["first", "second"]).select(*TEXT, "place", "rank"))


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches of repeated lines with enough words that begin, or end, at each line."""
    runs = lines.selectExpr(*TEXT, "place", "words", "place - row_number() OVER (PARTITION BY doc_id, text_id ORDER BY place) AS run")
    sums = runs.selectExpr("*", "sum(words) OVER (PARTITION BY doc_id, text_id, run ORDER BY place) AS up_to")
    # Each line has a word, so word counts number the lines of a run in order.
    ahead = f"(PARTITION BY doc_id, text_id, run ORDER BY up_to - words RANGE BETWEEN CURRENT ROW AND {min_words - 1} FOLLOWING)"
    behind = f"(PARTITION BY doc_id, text_id, run ORDER BY up_to RANGE BETWEEN {min_words - 1} PRECEDING AND CURRENT ROW)"
    counted = sums.selectExpr(*TEXT, "place", f"count(*) OVER {ahead} AS n_ahead", f"sum(words) OVER {ahead} AS words_ahead",
                              f"count(*) OVER {behind} AS n_behind", f"sum(words) OVER {behind} AS words_behind")
    begin = counted.where(f"words_ahead >= {min_words}").selectExpr(*TEXT, "place", "CAST(n_ahead AS INT) AS n_lines")
    end = counted.where(f"words_behind >= {min_words}").selectExpr(
        *TEXT, "CAST(place - n_behind + 1 AS INT) AS place", "CAST(n_behind AS INT) AS n_lines")
    return materialize(begin.union(end).distinct())


def _later_copies(stretches: DataFrame, suffixes: DataFrame, length: int) -> DataFrame:
    """First and last line of later copies of stretches of ``length`` to twice as many lines.

    Two overlapping blocks of ``length`` lines cover such a stretch, so their ranks name its interval.
    Where a copy overlaps the first one, it begins behind it, so that the first one stays whole.
    """
    wanted = stretches.where(F.col("n_lines").between(length, 2 * length - 1)).withColumn(
        "last_block", F.col("place") + F.col("n_lines") - length)
    named = (wanted.join(suffixes.withColumnRenamed("rank", "first"), [*TEXT, "place"])
             .join(suffixes.selectExpr(*TEXT, "place AS last_block", "rank AS second"), [*TEXT, "last_block"]))
    interval = ["n_lines", "first", "second"]
    earliest = named.groupBy(*interval).agg(F.min(F.struct(*TEXT, "place")).alias("earliest"), F.count("*").alias("copies"))
    behind_first = """CASE WHEN doc_id = earliest.doc_id AND text_id = earliest.text_id
        THEN greatest(place, earliest.place + n_lines) ELSE place END AS place"""
    return (named.join(earliest.where("copies > 1"), interval)
            .selectExpr(*TEXT, behind_first, "place + n_lines - 1 AS last").where("place <= last"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_id`` and ``removed``: the numbers of the lines, from 0, that belong to later copies."""
    lines = materialize(_lines(docs))
    suffixes = lines.join(_ranked(lines, "line_a", "line_b"), ["line_a", "line_b"])
    suffixes = materialize(suffixes.select(*TEXT, "place", "line_no", "words", "rank").dropDuplicates([*TEXT, "place"]))
    numbers = suffixes.select(*TEXT, "place", "line_no")
    stretches = _stretches(suffixes, min_words)
    longest = stretches.agg(F.max("n_lines")).first()[0] or 0
    suffixes, length, copies = suffixes.select(*TEXT, "place", "rank"), 1, None
    while length <= longest:
        found = _later_copies(stretches, suffixes, length)
        copies = found if copies is None else copies.union(found)
        if 2 * length <= longest:
            suffixes = _doubled(suffixes, length)
        length *= 2
    if copies is None:
        copies = stretches.selectExpr(*TEXT, "place", "place AS last")
    places = copies.selectExpr(*TEXT, "explode(sequence(place, last)) AS place").distinct()
    return places.join(numbers, [*TEXT, "place"]).groupBy(*TEXT).agg(F.collect_list("line_no").alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without the later copies of repeated runs of lines.

    A run is a series of lines, blank ones aside, with ``min_words`` words or more
    that occurs twice or more, in any documents. Its copy in the smallest
    ``doc_id`` stays; of copies that overlap, as in a line repeated many times, the
    first stays whole. A text that repeats others entirely becomes empty. All rows
    and columns are kept; ``n_chars``, where there is one, follows the new text.
    Missing texts and rows without a ``doc_id`` stay as they are. Equal rows, with
    one ``doc_id`` and text, count as one text and are all treated alike.
    """
    # Columns are named by their table, as the documents may have any others.
    removed = repeated_lines(docs, min_words)
    text = docs["text"].cast("string")
    kept = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(removed["removed"], number))
    new_text = F.when(removed["removed"].isNull(), text).otherwise(F.array_join(kept, "\n"))
    changed = {"text": new_text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(removed["removed"].isNull(), docs["n_chars"]).otherwise(
            F.length(new_text).cast(docs.schema["n_chars"].dataType))
    same_text = (docs["doc_id"].cast("long") == removed["doc_id"]) & (F.xxhash64(text) == removed["text_id"])
    return docs.join(removed, same_text, "left").select(
        *(changed[name].alias(name) if name in changed else docs[name] for name in docs.columns))
